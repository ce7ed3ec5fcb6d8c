"""One query per text operator over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import broadcast_if_small, checkpointed, document_columns, tokenizer_file
from orderlens.llm.html_text import extract_main_text
from orderlens.llm.language_id import identify_language, language_dictionaries
from orderlens.llm.licence_scan import scan_licences
from orderlens.llm.mixing import mix_documents
from orderlens.llm.packing import pack, token_pieces
from orderlens.llm.periodic_runs import find_runs
from orderlens.llm.quality_rules import judge_quality
from orderlens.llm.shingle_join import link_documents
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.toxicity import learn_toxicity, score_toxicity
from orderlens.llm.vector_codes import encode_vectors, fit_codebooks
from orderlens.llm.vector_search import integer_vectors, search
from orderlens.llm.web_archives import read_archives, write_archives
from orderlens.sources.tables import read_table, scratch_dir


def _part(of: int) -> Column:
    """A fixed random part, 0 to of - 1, for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, folder, "labels").where(_part(5) != 0)))
    return scored.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, language_dictionaries(docs.where(_part(3) != 1)))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score", "certain")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 2048."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Sequences of 2048 tokens: each piece's token ids and place."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences as possible, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    # the checksum is taken first, so that only places, not the ids, pass through the packing
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that near-equal texts connect."""
    return link_documents(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licences(document_columns(read_table(spark, folder, "documents"), "doc_id", "text"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document, how many runs its text has, the longest one, and checksums of all runs and of the
    text without their repeats."""
    found = find_runs(docs)
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    found = found.withColumn("longest", F.try_element_at(F.array_sort(order), F.lit(1)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of eight bytes, with what the code loses, for it and for its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    encoded = checkpointed(encode_vectors(vectors, books)).alias("v")
    by_label = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    met = encoded.join(broadcast_if_small(by_label).alias("l"), F.expr("v.label <=> l.label"))
    return met.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size, checksum and kind of each record."""
    packages = write_archives(read_table(spark, folder, "pages"), scratch_dir(spark, "web-archives"))
    records = read_archives(packages)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    digest = F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1))
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
