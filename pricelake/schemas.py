"""Column lists and schemas shared by the sources, operators and marts."""

from pyspark.sql import types as T

# The 18 fields of one scraped listing, in contract order.  Every field is a
# nullable string exactly as scraped.
CONTRACT_FIELDS = (
    "title",
    "name",
    "product_current_price",
    "product_old_price",
    "product_discount",
    "product_url",
    "product_image_url",
    "product_seller",
    "product_availability",
    "product_category",
    "product_subcategory",
    "product_unit",
    "product_weight",
    "scraping_time",
    "timestamp_timezone",
    "product_brand",
    "product_ram",
    "product_storage",
)

CONTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CONTRACT_FIELDS])

# Date columns of the staging table and of dim_date (29 columns).
DATE_COLUMNS = (
    "date_id", "date", "day", "year", "month", "quarter", "month_name", "day_name",
    "day_of_week", "day_of_year", "week_of_year", "is_weekend", "is_holyday",
    "holyday_name", "is_workday", "is_leap_year", "is_month_start", "is_month_end",
    "is_quarter_start", "is_quarter_end", "is_year_start", "is_year_end",
    "is_week_start", "is_week_end", "season", "is_winter", "is_spring", "is_summer",
    "is_autumn",
)

# Clock columns of the staging table and of dim_time (18 columns).
TIME_COLUMNS = (
    "time_id", "time_12", "time_24", "hour_12", "hour_24", "minute", "second",
    "meridiem", "is_am", "is_pm", "part_of_day", "is_morning", "is_afternoon",
    "is_evening", "is_night", "is_noon", "is_midnight", "is_midday",
)

# Product columns of the staging table (23 plus the brand source).
PRODUCT_COLUMNS = (
    "product_name", "product_url", "product_image_url", "product_seller",
    "product_category", "product_subcategory", "product_brand", "product_brand_source",
    "product_measuring_unit", "product_ram", "product_storage", "timestamp_timezone",
    "product_current_price", "product_old_price", "product_discount_amount",
    "product_discount_percentage", "product_weight", "product_count",
    "product_has_discount", "product_availability", "product_has_image_url",
    "product_has_ram", "product_has_storage", "product_is_marketplace_seller",
)

FACT_COLUMNS = (
    "fact_id", "product_sk", "seller_sk", "date_id", "time_id",
    "product_current_price", "product_old_price", "product_discount_amount",
    "product_discount_percentage", "product_has_discount", "product_availability",
    "product_count", "product_weight", "product_measuring_unit",
)

DIM_PRODUCT_COLUMNS = (
    "product_sk", "product_name", "product_brand", "product_category",
    "product_subcategory", "product_url", "product_has_image_url", "product_image_url",
    "product_has_ram", "product_has_storage", "product_ram", "product_storage",
)

LOCAL_ZONE = "Africa/Cairo"
