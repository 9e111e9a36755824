"""Schemas of the Parquet datasets in a corpus folder. The operators depend on these column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")
EMBEDDINGS = Dataset("embeddings", "vec_id bigint, embedding array<float>, label int")
PAGES = Dataset("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Dataset(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

ALL = (DOCUMENTS, LABELS, BENCHMARK, EMBEDDINGS, PAGES, CONVERSATIONS)


def is_held_out(n_buckets: int) -> Column:
    """Flag about one in `n_buckets` documents as the holdout set by hashing `doc_id`. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0, F.lit(True)
    )
