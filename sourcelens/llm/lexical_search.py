"""Ranked lexical search: the best documents for each of a set of queries.

A document's score for a query is the sum of its impacts for the query's terms, each a
term weight times a saturated term frequency, in whole numbers. Most documents
never get that far. Every document's impacts are folded into a short sketch: each
term has a coordinate by hash, which holds the largest impact of its terms. Looking
up a query's terms in the sketch gives a bound that no score exceeds; one matrix product looks up
all queries in many sketches. Documents are then scored exactly in descending order of
their bounds, until the bound falls below the worst of the best scores so far.

Queries are taken in blocks of bounded size, each against all documents. Terms that no query of a
block has can't add to its scores, so only the others are kept of each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sourcelens.llm.word_tokens import in_chunks
from sourcelens.session import work_location

SKETCH_WIDTH = 1024
BLOCK_BYTES = 1 << 20
# Documents are scored so many at a time, and held in matrices of so many cells.
SCORED_AT_ONCE = 64
MATRIX_CELLS = 1 << 22
# Tasks' best documents are merged in so many parts before all of a query's meet.
MERGE_PARTS = 64
NO_ID = (1 << 63) - 1

# A-Z become lower case; ASCII characters other than letters and digits become spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The maximal stretches of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class QueryBlock:
    """Some queries: their ids, the terms they have and which of these each one has."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]


def query_blocks(rows: Iterator[Row], block_bytes: int = BLOCK_BYTES) -> Iterator[QueryBlock]:
    """Blocks of the queries (id, text) of up to ``block_bytes`` of text, or a single longer one."""
    block, size = QueryBlock([], {}, []), 0
    for id_, text in rows:
        if block.ids and size + len(text or b"") > block_bytes:
            yield block
            block, size = QueryBlock([], {}, []), 0
        numbers = [block.vocabulary.setdefault(t, len(block.vocabulary)) for t in sorted(set(terms_of(text)))]
        block.ids.append(id_)
        block.terms.append(np.array(numbers, np.int64))
        size += len(text or b"")
    if block.ids:
        yield block


def _postings(vocabulary: dict[bytes, int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(batch.column("text").to_pylist()):
                found = [terms_of(t) for t in texts]
                sizes = np.array([len(f) for f in found])
                numbers = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(-1)), np.int64, int(sizes.sum()))
                keys = np.repeat(np.arange(len(texts)), sizes)[numbers >= 0] * len(vocabulary) + numbers[numbers >= 0]
                keys, counts = np.unique(keys, return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32))
                terms = pa.ListArray.from_arrays(offsets, pa.array(keys % len(vocabulary), pa.int32()))
                counts = pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))
                yield pa.record_batch([batch.column("id")[at : at + len(texts)], pa.array(sizes), terms, counts], ["id", "n_terms", "terms", "counts"])
                at += len(texts)

    return find


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` have, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The k best (score, id) of one query so far: highest scores, then smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a score needs to count."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort([ids, -scores])[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def sketches(impacts: np.ndarray, coordinates: np.ndarray, width: int) -> np.ndarray:
    """For each row of ``impacts`` (documents by terms), the largest impact at each coordinate."""
    order = np.argsort(coordinates, kind="stable")
    used, first = np.unique(coordinates[order], return_index=True)
    found = np.zeros((len(impacts), width))
    found[:, used] = np.maximum.reduceat(impacts[:, order], first, axis=1)
    return found


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int, width: int):
    coordinates = np.arange(len(weights)) * 2654435761 % (1 << 32) * width >> 32
    lookups = np.zeros((width, len(queries)))
    for q, terms in enumerate(queries):
        np.add.at(lookups[:, q], coordinates[terms], 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        step = max(1, MATRIX_CELLS // max(len(weights), width))
        for batch in chain.from_iterable((b[i : i + step] for i in range(0, len(b), step)) for b in batches):
            lists, ids = batch.column("terms"), batch.column("id").to_numpy()
            terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            lengths = 50 + 50 * batch.column("n_terms").to_numpy() * documents // all_terms
            impacts = np.zeros((len(batch), len(weights)), np.int64)
            impacts[doc, terms] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[doc]))
            # Whole numbers below 2^53, so the product is exact.
            bounds = sketches(impacts, coordinates, width) @ lookups
            for q, (own, found) in enumerate(zip(queries, best)):
                bound = bounds[:, q]
                left = np.flatnonzero(bound >= found.least)
                left = left[np.argsort(-bound[left], kind="stable")]
                for i in range(0, len(left), SCORED_AT_ONCE):
                    if bound[left[i]] < found.least:
                        break
                    now = left[i : i + SCORED_AT_ONCE]
                    found.add(impacts[now[:, None], own].sum(axis=1), ids[now])
        numbers = np.repeat(np.arange(len(queries)), [len(b.ids) for b in best])
        columns = [np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (numbers, *columns)], ["query", "id", "score"])

    return search


def _search_block(docs: DataFrame, block: QueryBlock, query_id: str, id_type: str, doc_id: str, k: int, width: int) -> DataFrame:
    spark = docs.sparkSession
    location = work_location(spark, "search")
    docs.mapInArrow(_postings(block.vocabulary), "id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0").write.parquet(location)
    postings = spark.read.parquet(location)
    documents, all_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of the block.
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(block.vocabulary))], np.int64)
    found = postings.mapInArrow(_search(block.terms, weights, documents, all_terms, k, width), "query long, id long, score long")
    found = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGE_PARTS)))
    order = (F.desc("score"), F.asc("id"))
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, query_id {id_type}")
    own_id = F.when(F.col("id") != NO_ID, F.col("id"))
    return found.join(names, "query").select(F.col("query_id").alias(query_id), "rank", own_id.alias(doc_id), "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
    sketch_width: int = SKETCH_WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(``query_id``, rank, ``doc_id``, score): the ``k`` best rows of ``docs`` for each row of ``queries``.

    Both tables have a column ``text``. Only scores above 0 count; equal ones are ranked by ascending
    id, which is a whole number, and rows without one come last. Repeated rows of ``docs`` are
    ranked each, and repeated rows of ``queries`` answered each. A null text has no terms, and a query without
    terms no rows. Other columns are left out.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(text).cast("binary").alias("text"))
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("binary").alias("text"))
    id_type = asked.schema["id"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"`{query_id}` {id_type}, rank int, `{doc_id}` long, score long")
    for block in query_blocks(asked.toLocalIterator(), block_bytes):
        if not block.vocabulary:
            continue
        result = result.unionByName(_search_block(texts, block, query_id, id_type, doc_id, k, sketch_width))
    return result
