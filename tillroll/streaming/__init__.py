"""Structured Streaming jobs that update tables incrementally as POS data arrives.

Uploads can be days late and every line affects revenue, so no job uses a watermark or drops rows.
Spark's state store holds only aggregates that grow with dates or menu items. State that grows with
the number of orders is stored in Parquet, where a batch accesses only the id ranges it needs.
"""
