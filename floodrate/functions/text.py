"""Text decoding for binary columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, substr, when

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip a leading BOM. Invalid sequences become U+FFFD instead of failing the job."""
    start = when(
        content.startswith(lit(BYTE_ORDER_MARK)), len(BYTE_ORDER_MARK) + 1
    ).otherwise(1)
    return make_valid_utf8(substr(content, start).cast("string"))
