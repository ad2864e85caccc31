"""Runnable jobs over the corpus tables: job(spark, tables_dir) -> DataFrame.

Tables: documents (doc_id, text, lang, source), labels (doc_id, toxic),
embeddings (vec_id, embedding) and conversations (conv_id, turn, role, text), one
``<name>.parquet`` each. Tokenizer definitions come from ``tokenizer_dir``, by
default the folder in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (bpe, chat, fill_middle, language, metric_tree, packing, pseudo_likelihood, quality_rules, simhash, token_files,
                       toxicity, vector_dedup, whitening)
from tally.llm.common import crc_of_id, tokenizer_file
from tally.llm.library_tokens import encoder
from tally.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Documents with at least this probability of the toxic label count as toxic.
TOXIC_FROM = 0.7
#: An embedding is there, and all its components are finite numbers.
WHOLE_VECTOR = ("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND "
                "abs(x) < double('infinity'))")


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _library_encode(definition: str):
    """A function from text to ids that each worker sets up for itself."""
    return lambda text: encoder(definition).encode(text)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on the labelled documents outside the held-out third."""
    return toxicity.train_toxicity(docs, labels.where(crc_of_id("doc_id") % 3 != 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a third of the labels is held out from training."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = toxicity_model(docs, corpus_table(spark, tables_dir, "labels"))
    held_out = F.coalesce(crc_of_id("doc_id") % 3 == 1, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; returns counts and digests of ids and decoded texts."""
    definition = Path(tokenizer_file(WORD_TOKENIZER, tokenizer_dir)).read_text(encoding="utf-8")
    made = corpus_table(spark, tables_dir, "documents").select("doc_id", bpe.encode_and_decode(definition)("text").alias("t"))
    return made.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("t.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and list the documents found on reading them back.

    The files go to ``out_dir`` or to a new folder under ``spark.checkpoint.dir``.
    """
    definition = Path(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)).read_text(encoding="utf-8")
    path = out_dir or work_dir(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, tables_dir, "documents"), _library_encode(definition), path, end_id=0)
    found = token_files.read_token_files(spark.read.schema(token_files.CHUNK_COLUMNS).parquet(path))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens; one row per piece with its ids' crc32."""
    definition = Path(tokenizer_file(WORD_TOKENIZER, tokenizer_dir)).read_text(encoding="utf-8")
    made = packing.pack_documents(docs, _library_encode(definition), end_id=1)
    return made.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus into training sequences."""
    return packed_pieces(corpus_table(spark, tables_dir, "documents"), tokenizer_dir)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector by inner product, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = corpus_table(spark, tables_dir, "embeddings").where(WHOLE_VECTOR).select("vec_id", steps.alias("vector"))
    return metric_tree.nearest_by_product(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (three words, three bits)."""
    found = simhash.simhash_components(corpus_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.9 or more."""
    return vector_dedup.vector_components(corpus_table(spark, tables_dir, "embeddings"), least=0.9)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the corpus."""
    return pseudo_likelihood.pseudo_likelihood(corpus_table(spark, tables_dir, "documents"))


def language_profiles(docs: DataFrame) -> language.LanguageProfiles:
    """Learn from the documents outside the held-out fifth."""
    return language.learn_profiles(docs.where(crc_of_id("doc_id") % 5 != 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", F.coalesce(crc_of_id("doc_id") % 5 == 0, F.lit(False)).alias("held_out"),
                        language.language_of(language_profiles(docs))("text").alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return chat.rotate_perspectives(corpus_table(spark, tables_dir, "conversations"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, one row per component.

    Components are in steps of 1/64 around a million, so all sums are exact.
    ``deviation`` is an embedding's squared distance from the mean times the
    square of the number of distinct ones; it is null where a long can't hold it.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    vectors = corpus_table(spark, tables_dir, "embeddings").where(WHOLE_VECTOR).select("vec_id", steps.alias("vector"))
    apart = F.zip_with("vector", "sums", lambda x, s: F.try_subtract(F.try_multiply(F.col("count"), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = whitening.whiten(vectors, components=16).withColumn("deviation", deviation)
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "count", "deviation", "explained",
                        "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.col("count").alias("n"), "deviation", "whitened",
        F.get("explained", "at").alias("explained"), "identity_error")


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the result and of the text restored from it."""
    made = fill_middle.fill_in_middle(corpus_table(spark, tables_dir, "documents"), seed=1)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(fill_middle.original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = quality_rules.judge(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.exists("quality.broken", lambda name: name.isin(*quality_rules.BASE))
    return found.select("doc_id", "quality.measures.*", base.alias("base_failed"), "quality.kept", "quality.broken")
