"""Cost changes of long-standing policies between the base year and later policy years."""
