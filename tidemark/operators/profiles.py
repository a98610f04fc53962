"""Patches of the security master from vendor profile messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = {"company_name": "longName", "sector": "sector", "industry": "industry", "exchange": "exchange"}
COUNTS = ("n_updates", "updated_at")


def apply_updates(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each symbol's messages in the order received (ties: smaller ``update_id`` first).

    A text field that a message holds replaces the old value (anything but a string clears
    it), and one it leaves out stays; ``market_cap`` always follows the last message. Payloads
    that are no JSON object, or an empty one, and unknown symbols change nothing. The result
    can be the ``master`` of the next batch.
    """
    message = F.try_parse_json("payload")
    u = updates.select("symbol", F.struct("received_at", "update_id").alias("at"), message.alias("m"))
    shape = F.schema_of_variant("m")
    u = u.where(F.col("m").isNotNull() & shape.startswith("OBJECT<") & (shape != "OBJECT<>"))

    def value(key: str, kind: str):
        return F.try_variant_get("m", f"$.{key}", kind)

    def latest(key: str):
        held = value(key, "variant")
        text = F.when(F.schema_of_variant(held) == "STRING", value(key, "string"))
        return F.max_by(F.struct(text.alias("value")), F.when(held.isNotNull(), F.col("at")))

    number = F.schema_of_variant(value("marketCap", "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    new = u.groupBy("symbol").agg(
        F.count("*").alias("_n"), F.max("at").alias("_last"),
        F.max_by(F.struct(F.when(number, value("marketCap", "double")).alias("value")), "at").alias("_market_cap"),
        *[latest(key).alias(f"_{name}") for name, key in TEXT_FIELDS.items()])
    if COUNTS[0] not in master.columns:
        master = master.withColumns({COUNTS[0]: F.lit(0).cast("long"), COUNTS[1]: F.lit(None).cast("timestamp")})
    df = master.join(new, "symbol", "left")
    changed = {name: F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.value")).otherwise(F.col(name))
               for name in (*TEXT_FIELDS, "market_cap")}
    return df.withColumns({**changed, "n_updates": F.col("n_updates") + F.coalesce("_n", F.lit(0)),
                           "updated_at": F.coalesce("_last.received_at", "updated_at")}).select(*master.columns)
