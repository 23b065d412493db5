import time

from pyspark.sql import functions as F

from pricelake.functions import text, titles


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_normalize_label(spark):
    assert one(spark, text.normalize_label, "Home&amp;Garden/Tools+") == "home & garden tools plus"
    assert one(spark, text.normalize_label, "sports &amp;&amp; fitness") == "sports & fitness"
    assert one(spark, text.normalize_label, "N/A") is None
    assert one(spark, text.normalize_label, "  --\t") is None
    assert one(spark, text.normalize_label, "ثلاجة") == "ثلاجة"
    assert one(spark, text.normalize_label, None) is None


def test_classification_key(spark):
    def ck(v):
        return one(spark, lambda c: text.class_key(text.name_key(c)), v)
    assert ck("Cola 330ml Pack of 6") == "cola"
    assert ck("500 g") == "500 g"
    assert one(spark, text.name_key, None) == ""


def test_plain_number_and_price_text(spark):
    assert one(spark, text.plain_number, " 100 ") == 100.0
    assert one(spark, text.plain_number, "1,299") is None
    assert one(spark, text.plain_number, "EGP 5") is None
    assert one(spark, text.parse_price_text, "EGP 1,299.555") == 1299.56
    assert one(spark, text.parse_price_text, "0") is None
    assert one(spark, text.parse_price_text, "free") is None


def test_strip_keeps_inner_text(spark):
    assert one(spark, text.blank_to_null, "\t a  b \n") == "a  b"
    assert one(spark, text.blank_to_null, " \t ") is None


def test_ram_and_storage(spark):
    assert one(spark, titles.ram_gb, "Kit 2x8GB DDR4") == 16
    assert one(spark, titles.ram_gb, "Laptop 16GB RAM 512GB SSD") == 16
    assert one(spark, titles.ram_gb, "Phone 12/128GB") == 12
    assert one(spark, titles.ram_gb, "External 256GB SSD") is None
    assert one(spark, titles.storage_gb, "Drive 1TB NVMe") == 1024
    assert one(spark, titles.storage_kind, "Drive 1TB NVMe") == "NVMe SSD"
    assert one(spark, titles.storage_gb, "Laptop 16GB RAM 512GB SSD") == 512


def test_split_title(spark):
    df = spark.createDataFrame([("Phone X 128GB - Blue",)], "t string")
    name, specs, color = titles.split_title(F.col("t"))
    r = df.select(name.alias("n"), specs.alias("s"), color.alias("c")).first()
    assert (r.n, r.s, r.c) == ("Phone X", "128GB", "Blue")


def test_canonical_url_is_idempotent(spark):
    u = "HTTPS://WWW.Shop.example/Path/?utm_source=x&id=3&gclid=9#frag"
    first = one(spark, titles.canonical_url, u)
    assert first == "https://www.shop.example/Path/?id=3"
    assert one(spark, titles.canonical_url, first) == first
    assert one(spark, titles.canonical_url, "//cdn.example/a") == "https://cdn.example/a"


def test_quantity_text(spark):
    assert one(spark, titles.quantity_text, "Rice 1500 g") == "1.5 kg"
    assert one(spark, titles.quantity_text, "Cola 6 x 330ml") == "1980 ml"
    assert one(spark, titles.quantity_text, "Chair set of 4") == "4 pcs"
    assert one(spark, titles.quantity_text, "Chair") is None


def test_colour_of_very_long_titles(spark):
    assert one(spark, titles.colour, "White shoe, black laces - Red") == "Red"
    assert one(spark, titles.colour, "White shoe, black laces - size 4") == "Black"
    assert one(spark, titles.colour, "Redder قميص أزرق") == "Blue"
    assert one(spark, titles.colour, "goldfish") is None
    start = time.monotonic()
    assert one(spark, titles.colour, "long name " * 5_000 + "gray") == "Grey"
    assert time.monotonic() - start < 10
