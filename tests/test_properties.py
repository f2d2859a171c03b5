"""Properties that must hold for any input: idempotence, conservation, partitions of the input."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerlake.plans import discounts, kits
from ledgerlake.sources.tables import Tables

# generated raw tax numbers: digit strings with blanks and '.0' tails, and arbitrary text
RAW_IDS = st.one_of(
    st.from_regex(r"\A *[0-9]{1,11}(\.0{0,3})? *\Z"),
    st.text(max_size=12),
    st.none(),
)


def test_promotion_plus_close_out_is_the_discount(spark, sf_small):
    classified = discounts.classified_lines_from(Tables(spark, sf_small), None, None)
    priced = classified.filter(F.col("channel").isNotNull() & F.col("list_price").isNotNull()
                               & F.col("qty").isNotNull())
    discount = F.col("list_price") * F.col("qty").cast("decimal(20,2)") - F.col("revenue")
    broken = priced.filter((F.col("promotion") + F.col("close_out")) != discount.cast("decimal(38,2)"))
    assert priced.count() > 0 and broken.count() == 0
    # lines without a channel count with zeros, never with NULLs
    assert classified.filter(F.col("channel").isNull()
                             & ((F.col("promotion") != 0) | (F.col("close_out") != 0)
                                | F.col("promotion").isNull())).count() == 0


def test_candidates_split_into_matched_and_unmatched(spark, sf_small):
    t = Tables(spark, sf_small)
    bom = kits.kit_bom(t.erp_items)
    classes = kits.order_line_classes(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items))
    candidates = classes.filter(F.col("class") == "candidate").select("so_number", "transaction_line_id",
                                                                      "item_id")
    unmatched = kits.unmatched_component_lines(classes, bom).select("so_number", "transaction_line_id",
                                                                    "item_id")
    members = bom.filter(F.col("member_id").isNotNull()).select(F.col("member_id").alias("item_id")).distinct()
    matched = candidates.join(members, "item_id", "left_semi").select("so_number", "transaction_line_id",
                                                                      "item_id")
    assert matched.join(unmatched, ["so_number", "transaction_line_id"]).count() == 0
    assert matched.count() + unmatched.count() == candidates.count()
