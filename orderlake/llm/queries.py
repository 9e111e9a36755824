"""Queries that run each operator on a corpus directory with default settings. All take `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    boilerplate,
    chat,
    decontamination,
    mixing,
    sharding,
    token_store,
    toxicity,
)
from orderlake.llm.datasets import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    is_held_out,
)
from orderlake.llm.embedding_duplicates import find_embedding_duplicates
from orderlake.llm.katz import fit_katz
from orderlake.llm.near_duplicates import find_near_duplicates
from orderlake.llm.vocabulary import encode_corpus
from orderlake.sources.scratch import temporary_folder


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words matching benchmark items, and a digest of the item ids."""
    contamination = decontamination.find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, connected component, and keep flag."""
    return find_embedding_duplicates(EMBEDDINGS.read(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle set size, connected component, and keep flag."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out 20% of the labels from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    model = toxicity.fit_toxicity(
        documents, LABELS.read(spark, data_dir).filter(~is_held_out(5))
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% of the documents held out."""
    corpus = encode_corpus(DOCUMENTS.read(spark, data_dir), trains=~is_held_out(10))
    model = fit_katz(corpus, temporary_folder(spark, "katz"))
    return model.score(corpus).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_store_index(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Round-trip all documents through a token store and return each one's start offset, length and checksum."""
    store_path = f"{temporary_folder(spark, 'tokens')}/store"
    token_store.write_token_store(
        DOCUMENTS.read(spark, data_dir),
        store_path,
        token_store.default_tokenizer(),
        end_id,
    )
    return token_store.read_token_store(spark, store_path, with_ids=False)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant reply."""
    return chat.expand_replies(CONVERSATIONS.read(spark, data_dir))


def digest_chat_examples(turns: DataFrame) -> DataFrame:
    """Format `turns` and summarize the examples to verify that no turn is lost and no reply is trained on twice.

    For each conversation, return the count and digest of the turns in its longest example, the length and digest
    of the text selected by its loss masks, and the total length of its examples. Hashing needs the full text, so
    unlike formatting, this audit collects one copy of each conversation into a single row.
    """

    def collect_sorted(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("n_turns", "part", column)))[column]

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_examples = chat.expand_replies(turns, keep_unanswered=True).select(
        "conv_id",
        "n_turns",
        "part",
        F.transform(
            chat.parse_turns(F.when(F.col("is_whole"), F.col("text")).otherwise("")),
            serialize_turn,
        ).alias("turns"),
        chat.extract_target_text().alias("trained"),
        F.length("text").alias("chars"),
    )
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.flatten(collect_sorted("turns")).alias("turns"),
        F.array_join(collect_sorted("trained"), "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if(F.col("part") == 0).alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's size, checksum, shard, and position within the shard (`slot`).

    `grown_shard` is null: shards are balanced by bytes, so assignments for a larger shard count are not known
    in advance.
    """
    documents = DOCUMENTS.read(spark, data_dir).withColumns(
        {
            "size": sharding.record_size(),
            "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
        }
    )
    shard_map = sharding.ShardMapStore(
        spark, temporary_folder(spark, "shard-map")
    ).rebalance(documents, shards)
    return sharding.assign_shards(documents, shard_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's host and visible text, removing lines repeated across that host's pages."""
    pages = PAGES.read(spark, data_dir).select(
        "page_id",
        boilerplate.extract_host(F.col("url")).alias("host"),
        boilerplate.extract_visible_text(F.col("html")).alias("text"),
    )
    return boilerplate.drop_site_boilerplate(pages)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, token count, sampling rate in the balanced mix, and whether it was sampled."""
    documents = DOCUMENTS.read(spark, data_dir).withColumns(
        {
            "topic": mixing.classify_topic(F.col("text")),
            "n_tokens": mixing.word_count(F.col("text")),
        }
    )
    calibrated = mixing.calibrate(documents, mixing.BALANCED_MIX, F.col("n_tokens"))
    return calibrated.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "rate",
        (F.col("copies") > 0).alias("sampled"),
    )
