"""Telling the language of texts by compression.

For each language, a few labelled texts become a raw-content dictionary for zstandard. A text is
compressed with each dictionary, a stretch at a time so that the dictionary and not the text's own
beginning explains it, and belongs to the language that takes the fewest bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import document_columns, row_groups, with_columns

UNDETERMINED = "und"
_LEVEL = 3


def language_dictionaries(
    docs: DataFrame, texts_per_language: int = 200, chars_per_text: int = 1000, most_languages: int = 500
) -> dict[str, bytes]:
    """A dictionary per value of `lang`, from a bounded sample of its rows.

    Letters are lower-cased here and in the texts. The sample takes the texts with the lowest hashes of language and text, so equal texts count
    once and reruns agree; of each it takes the start. Rows without text or language take no part.
    """
    known = docs.select("lang", F.substring("text", 1, chars_per_text).alias("text")).where("lang is not null and text > ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("lang", "text"), "text")
    sample = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts_per_language)
    joined = sample.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    rows = joined.limit(most_languages + 1).collect()
    if len(rows) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    return {row["lang"]: row["text"].lower().encode() for row in sorted(rows)}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], stretch: int = 2048, least_margin: float = 0.02, id_column: str = "doc_id"
) -> DataFrame:
    """Per row of `docs`: its id, lang_pred, score and whether the choice is certain.

    score is the margin to the next language as a share of its bytes, brought to 0.5 to 1 (1 if
    there is one language only). A choice whose margin is under `least_margin` is not certain: most
    callers should reject it. A text that is null or has no letter, and every text when there are no
    dictionaries, is `und` with score 0. Ties go to the first language by name.
    """
    narrow = document_columns(docs, id_column, "text").toDF("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {
            lang: zstandard.ZstdCompressor(
                level=_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
            )
            for lang, content in shared.value.items()
        }
        for rows in row_groups(batches):
            found = [_choose(text, compressors, stretch) for text in rows.column("text").to_pylist()]
            langs, margins = zip(*found)
            yield with_columns(
                rows,
                ["doc_id"],
                lang_pred=pa.array(langs, pa.string()),
                score=pa.array([0.0 if m is None else 0.5 + m / 2 for m in margins], pa.float64()),
                certain=pa.array([m is not None and m >= least_margin for m in margins], pa.bool_()),
            )

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, certain boolean")


def _choose(text: str | None, compressors: dict, stretch: int) -> tuple[str, float | None]:
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, None
    data = text.lower().encode("utf-8", "surrogatepass")
    parts = [data[i : i + stretch] for i in range(0, len(data), stretch)]
    sizes = sorted((sum(len(c.compress(part)) for part in parts), lang) for lang, c in compressors.items())
    (best, lang), others = sizes[0], sizes[1:]
    return lang, (others[0][0] - best) / others[0][0] if others else 1.0
