"""Column names shared by all jobs."""

# Maps each of the five daily quote fields to its CSV export header.
FIELD_HEADERS = {
    "price": "Price",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "volume": "Vol.",
}
FIELDS = tuple(FIELD_HEADERS)

# The fields of an intraday quote.
FEED_FIELDS = ("price", "volume")

DATE_HEADER = "Date"

# Maps each raw text column to its CSV export header.
CELL_HEADERS = {
    "date_text": DATE_HEADER,
    "price_text": "Price",
    "open_text": "Open",
    "high_text": "High",
    "low_text": "Low",
    "volume_text": "Vol.",
    "change_text": "Change %",
}

# Maps raw text columns to the numeric columns they are parsed into.
NUMERIC_CELLS = {
    "price_text": "price",
    "open_text": "open_price",
    "high_text": "high_price",
    "low_text": "low_price",
    "volume_text": "volume",
    "change_text": "change_pct",
}
