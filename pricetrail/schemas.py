"""Explicit schemas for all input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


RAW_PRODUCTS_SCHEMA = _build_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
    base_price=DoubleType(),
    rating=DoubleType(),
    review_count=LongType(),
    scraped_at=StringType(),
    source=StringType(),
)
OBSERVATION_COLUMNS = RAW_PRODUCTS_SCHEMA.fieldNames()

LISTINGS_SCHEMA = _build_schema(
    asin=StringType(),
    title=StringType(),
    price=DoubleType(),
    rating=DoubleType(),
    review_count=LongType(),
    search_term=StringType(),
    scraped_at=TimestampNTZType(),
    source=StringType(),
)
LISTING_COLUMNS = LISTINGS_SCHEMA.fieldNames()

INPUT_SCHEMAS = {
    "raw_products": RAW_PRODUCTS_SCHEMA,
    "product_updates": StructType(
        [
            *_build_schema(update_id=LongType(), batch_no=IntegerType()),
            *RAW_PRODUCTS_SCHEMA,
        ]
    ),
    "feed_lines": _build_schema(
        file_id=LongType(), line_no=LongType(), line=StringType()
    ),
    "tracked_products": _build_schema(
        product_name=StringType(),
        category=StringType(),
        base_price=DoubleType(),
        rating=DoubleType(),
        review_count=LongType(),
    ),
    "product_selections": _build_schema(
        selection_id=LongType(),
        selected_at=TimestampNTZType(),
        product_names=ArrayType(StringType()),
    ),
    "search_terms": _build_schema(
        term_id=LongType(), search_term=StringType(), max_pages=IntegerType()
    ),
    "search_pages": _build_schema(
        page_id=LongType(),
        url=StringType(),
        html=StringType(),
        search_term=StringType(),
        page_no=IntegerType(),
        fetched_at=TimestampNTZType(),
    ),
    "scraped_listings": LISTINGS_SCHEMA,
}
