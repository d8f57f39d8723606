"""SVG rendering of cost change histograms. Figures are built from aggregated bins, never from individual pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    sort_array,
    struct,
    try_divide,
    url_encode,
    zeroifnull,
)

from floodrate.plans.changes.terms import STATE_YEAR

# Each bin occupies an area one unit wide and one unit high. Hovering anywhere in it shows the bin's tooltip.
_SVG_BAR_TEMPLATE = """<g transform="translate(%d)"><title>%d pairs from %s</title><path d="M0 0h1v1h-1z" opacity="0"/>
<rect x="0.1" width="0.8" y="%s" height="%s"/></g>"""
_SVG_FIGURE_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 1000 500" font-family="sans-serif" font-size="14">
<rect width="1000" height="500" fill="white"/>
<text x="100" y="30" font-size="18">Cost changes in %s from the base year to policy year %d</text>
<svg x="100" y="60" width="860" height="380" viewBox="0 0 %d 1" preserveAspectRatio="none" fill="#1f77b4">
%s
</svg>
<path d="M100 60V440H960" fill="none" stroke="gray"/>
<text x="92" y="65" text-anchor="end">%d</text>
<text x="92" y="255" text-anchor="end">Pairs</text>
<text x="92" y="440" text-anchor="end">0</text>
<text x="100" y="462">%s</text>
<text x="530" y="462" text-anchor="middle">%s</text>
<text x="960" y="462" text-anchor="end">%s</text>
<text x="530" y="488" text-anchor="middle">Change in cost</text>
</svg>
"""


def render_histograms(histograms: DataFrame) -> DataFrame:
    """Render ``distribution.change_histograms`` output as a ``filename`` and ``svg`` markup per state and year."""
    count = col("pair_count")
    height = F.round(
        zeroifnull(
            try_divide(count, F.max(count).over(Window.partitionBy(*STATE_YEAR)))
        ),
        4,
    )
    bar = format_string(
        _SVG_BAR_TEMPLATE,
        "bin",
        count,
        _format_percent(col("lower_edge")),
        F.round(1 - height, 4),
        height,
    )

    state = url_encode("propertyState")
    year = col("policy_year")
    bars = array_join(sort_array(collect_list(struct("bin", "bar")))["bar"], "\n")
    low = F.min("lower_edge")
    high = F.max("upper_edge")
    ticks = map(_format_percent, (low, (low + high) / 2, high))
    with_bars = histograms.withColumn("bar", bar)
    return with_bars.groupBy(*STATE_YEAR).agg(
        format_string("%s_year_%d.svg", state, year).alias("filename"),
        format_string(
            _SVG_FIGURE_TEMPLATE, state, year, F.count("*"), bars, F.max(count), *ticks
        ).alias("svg"),
    )


def _format_percent(ratio: Column) -> Column:
    return format_string("%+.0f%%", ratio * 100)
