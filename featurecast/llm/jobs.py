"""Jobs that apply the text operators to whole tables under a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Vocabulary files
are read from the folder in ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm import alignment, decontamination, language, line_quality, near_duplicates, page_text, personal_data, pieces, quality, repeated_passages, token_files, whitening
from featurecast.session import new_work_path

END_ID = 2
#: Least probability of the top grade for a document to be selected.
LEAST_TOP_PROBABILITY = 0.7


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as checksummed token files and list what they hold."""
    folder = new_work_path(spark, "tokens")
    token_files.write_token_files(spark, _table(spark, data_dir, "documents"), folder, tokenizer_file or vocabulary("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, folder)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents, and whether they decode to the same text."""
    return pieces.round_trip(_table(spark, data_dir, "documents"), model_file or vocabulary("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of pieces in the likeliest segmentation of all documents.

    The model's pieces and scores are read as a unigram vocabulary.  If the file holds
    a BPE model, its own tokenizer merges differently and gives other counts (about an
    eighth fewer with the 32,000-piece file), so don't budget its tokens with these.
    """
    return pieces.count_pieces(_table(spark, data_dir, "documents"), model_file or vocabulary("piece_bpe_32k.model"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return near_duplicates.near_duplicates(spark, _table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items that it holds."""
    return decontamination.contaminated_items(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of those that name theirs."""
    documents = _table(spark, data_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(documents.where(F.col("doc_id").isNotNull() & ~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three grades: a good, harmless document has 2, and each fault costs one."""
    return _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of all documents, and whether each is selected for training."""
    documents = _table(spark, data_dir, "documents")
    rated = quality.rate_quality(documents, quality.fit_quality_model(documents, quality_ratings(spark, data_dir)))
    return rated.withColumn("selected", F.col("top_probability") >= LEAST_TOP_PROBABILITY)


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of all documents, and whether their lines are mostly content."""
    documents = _table(spark, data_dir, "documents")
    ratings = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return line_quality.apply_quality_rules(documents, line_quality.fit_on_documents(documents, ratings))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in all documents."""
    return personal_data.find_personal_data(spark, _table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents once passages that occur earlier are cut."""
    return repeated_passages.remove_repeated_passages(spark, _table(spark, data_dir, "documents")).drop("kept")


def token_alignments(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, with a digest of the groups."""
    files = tokenizer_file or vocabulary("byte_bpe_50k.json"), model_file or vocabulary("piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    supported = alignment.with_link_support(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened principal coordinates of all embeddings."""
    return whitening.whiten(spark, _table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages"), page_text.fit_content_model())
