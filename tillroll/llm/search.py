"""Rank all documents for each of many search texts, exactly, with a tree of documents.

Scoring.  A term is worth more the fewer documents hold it, and counts for more the more often a
document repeats it and the shorter the document is.  All sums are whole numbers, so results are
the same however the table is cut.

Index.  Each document is reduced to the terms that any search text has.  Its terms, rarest first,
are a path in a tree, and documents of about the same length that begin alike share the beginning
of their paths.  Every
node knows the most repeats of its term and the least length below it; every branch at the root
also knows the most repeats of each term below it.  From these follows the best score a branch can
hold.  A search goes through the branches from the most promising one, depth first, and leaves a
branch as soon as it can't beat the results at hand.

Search texts are taken in blocks of bounded size, each of which is sent to all workers.  Every task
builds trees of at most TREE documents and passes on its best results for each search text.

Null texts have no terms: such documents are never found and such searches find nothing.  Rows
that share the id of a search are one search.  Repeated documents are found each for itself, those
without an id never, though they count as documents.  Further columns don't matter.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.words import word_blocks
from tillroll.session import durable
from tillroll.sources.tables import table_path

TREE = 10_000  # documents in one tree
SEARCH_BYTES = 20_000_000  # search texts sent to all workers at once
LENGTH_SHARE = 90  # percent of a document's length that counts against it


def term_value(times, length):
    """What ``times`` occurrences add for a term of weight 1 in a document of scaled length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def restrict(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Id, number of terms, and numbers and repeats of the known terms of each text with terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def of(texts: pd.Series) -> pd.DataFrame:
        number, out = known.value.get, []
        for text in texts:
            own: Counter[int | None] = Counter()
            for words in word_blocks(text):
                own.update(map(number, words))
            n = sum(own.values())
            own.pop(None, None)
            out.append((n, list(own), list(own.values())))
        return pd.DataFrame(out, columns=["n", "terms", "times"])

    return docs.select("id", of("text").alias("found")).select("id", "found.*").where("n > 0")


class DocumentTree:
    """Documents as paths of terms, rarest term first."""

    def __init__(self, ids: list, lengths: np.ndarray, terms: list[np.ndarray],
                 times: list[np.ndarray]):
        """``terms`` are ranks by rarity, ascending in each document; every document has some."""
        self.ids = ids
        # What each term of a document adds for a weight of 1.
        self.values = [dict(zip(t.tolist(), term_value(n.astype(np.int64), m).tolist()))
                       for t, n, m in zip(terms, times, lengths)]
        # Nodes in depth-first order: a node's descendants are those up to its end.
        self.term: list[int] = []
        self.most: list[int] = []  # repeats of the term
        self.shortest: list[int] = []
        self.end: list[int] = []
        self.here: dict[int, list[int]] = defaultdict(list)  # documents whose path ends at a node
        self.roots: list[int] = []
        repeats = [n.tolist() for n in times]
        self._build(repeats, lengths.tolist(), [t.astype(">u4").tobytes() for t in terms])
        self._summarise(repeats)

    def _build(self, repeats: list[list[int]], lengths: list[int], keys: list[bytes]) -> None:
        # Documents of about the same length are kept together, which makes bounds tighter.
        size = [m.bit_length() for m in lengths]
        order = sorted(range(len(keys)), key=lambda d: (size[d], keys[d]))
        paths = [list(self.values[d]) for d in order]
        shared = [0]  # terms that a path begins with and the one before it too
        for i in range(1, len(order)):
            own, before, n = paths[i], paths[i - 1], 0
            if size[order[i]] == size[order[i - 1]]:
                most = min(len(own), len(before))
                while n < most and own[n] == before[n]:
                    n += 1
            shared.append(n)
        shared.append(0)
        above: list[int] = []  # nodes from the root to the last document
        for i, d in enumerate(order):
            # Terms that no neighbour shares need no nodes.
            own = paths[i][:max(shared[i], shared[i + 1], 1)]
            times, length = repeats[d], lengths[d]
            for node in above[shared[i]:]:
                self.end[node] = len(self.term)
            del above[shared[i]:]
            for node, n in zip(above, times):
                self.most[node] = max(self.most[node], n)
                self.shortest[node] = min(self.shortest[node], length)
            if not above:
                self.roots.append(len(self.term))
            new = len(own) - len(above)
            times = times[len(above):len(own)]
            self.term += own[len(above):]
            above += range(len(self.term) - new, len(self.term))
            self.most += times
            self.shortest += [length] * new
            self.end += [0] * new
            self.here[above[-1]].append(d)
        for node in above:
            self.end[node] = len(self.term)

    def _summarise(self, repeats: list[list[int]]) -> None:
        """The most repeats of every term in every branch at the root."""
        self.root_shortest = np.array([self.shortest[r] for r in self.roots], np.int64)
        self.below: list[dict[int, int]] = []
        for root in self.roots:
            most: dict[int, int] = {}
            for node in range(root, self.end[root]):
                for d in self.here.get(node, ()):
                    for term, n in zip(self.values[d], repeats[d]):
                        if n > most.get(term, 0):
                            most[term] = n
            self.below.append(most)
        # The same by term.
        term = np.fromiter((t for own in self.below for t in own), np.int64)
        order = np.argsort(term, kind="stable")
        self.branch = np.repeat(np.arange(len(self.roots)), [len(own) for own in self.below])[order]
        self.branch_most = np.fromiter((n for own in self.below for n in own.values()), np.int64)[order]
        self.of_term = np.searchsorted(term[order], np.arange(term.max() + 2))

    def search(self, weights: dict[int, int], top: int, best: list[tuple]) -> None:
        """Bring ``best``, (-score, id) in ascending order, up to date with this tree."""
        asked = sorted(t for t in weights if t < len(self.of_term) - 1)
        bound = np.zeros(len(self.roots), np.int64)
        for term in asked:
            part = slice(self.of_term[term], self.of_term[term + 1])
            branches = self.branch[part]
            bound[branches] += weights[term] * term_value(self.branch_most[part], self.root_shortest[branches])
        for b in np.argsort(-bound, kind="stable").tolist():
            if not bound[b] or len(best) == top and bound[b] < -best[-1][0]:
                return
            self._search_branch(b, asked, weights, top, best)

    def _search_branch(self, b: int, asked: list[int], weights: dict[int, int], top: int,
                       best: list[tuple]) -> None:
        root, length, below = self.roots[b], int(self.root_shortest[b]), self.below[b]
        # What the terms from each one on can add anywhere in this branch.
        values = [weights[t] * term_value(below[t], length) if t in below else 0 for t in reversed(asked)]
        rest = list(accumulate(values, initial=0))[::-1]
        node, above = root, [(self.end[root], 0)]  # end and bound of the path, for each ancestor
        while node < self.end[root]:
            while node >= above[-1][0]:
                above.pop()
            term, path = self.term[node], above[-1][1]
            if term in weights:
                path += weights[term] * term_value(self.most[node], self.shortest[node])
            if len(best) == top and path + rest[bisect_right(asked, term)] < -best[-1][0]:
                node = self.end[node]
                continue
            for d in self.here.get(node, ()):
                own = self.values[d]
                score = sum([weights[t] * own[t] for t in weights.keys() & own.keys()])
                if score > 0:
                    insort(best, (-score, self.ids[d]))
                    del best[top:]
            above.append((self.end[node], path))
            node += 1


def collection_figures(rows: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents, terms with repeats, and for each of ``size`` known terms its documents."""
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    for row in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    return n, total, held


def search_block(docs: DataFrame, searches: list[tuple[int, bytes]], top: int) -> DataFrame:
    """The best ``top`` documents of every task for each of a block of numbered search texts."""
    asked = [(number, {w for words in word_blocks(text) for w in words}) for number, text in searches]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*[own for _, own in asked])))}
    rows = durable(restrict(docs, vocabulary))
    n_docs, n_terms, held = collection_figures(rows, len(vocabulary))
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()]
    prepared = docs.sparkSession.sparkContext.broadcast((rank, [
        (number, {int(rank[vocabulary[w]]): weight[vocabulary[w]] for w in own}) for number, own in asked]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank, wanted = prepared.value
        best: dict[int, list[tuple]] = {number: [] for number, _ in wanted}
        for batch in batches:
            for start in range(0, len(batch), TREE):
                part = batch[start:start + TREE]
                ranks = [rank[t] for t in part["terms"]]
                orders = [np.argsort(r) for r in ranks]
                tree = DocumentTree(part["id"].tolist(), part["length"].to_numpy(),
                                    [r[o] for r, o in zip(ranks, orders)],
                                    [t[o] for t, o in zip(part["times"], orders)])
                for number, weights in wanted:
                    tree.search(weights, top, best[number])
        found = [(number, doc_id, -score) for number, own in best.items() for score, doc_id in own]
        if found:
            yield pd.DataFrame(found, columns=["number", "id", "score"])

    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {n_docs}) div {max(n_terms, 1)}")
    kind = docs.schema["id"].dataType.simpleString()
    return (rows.where("id IS NOT NULL AND size(terms) > 0")
            .select("id", length.alias("length"), "terms", "times")
            .mapInPandas(run, f"number long, id {kind}, score long"))


def search(docs: DataFrame, searches: DataFrame, top: int = 10, id_column: str = "doc_id",
           search_id: str = "item_id", text_column: str = "text",
           block_bytes: int = SEARCH_BYTES) -> DataFrame:
    """The ``top`` best documents for each search text: search id, rank, document id and score.

    Equal scores are ranked by ascending document id; only scores above 0 count.  Both tables
    have their texts in ``text_column``.
    """
    text = F.col(f"`{text_column}`").cast("binary").alias("text")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text)
    asked = durable(searches.select(F.col(f"`{search_id}`").alias("search"), text).where("text IS NOT NULL")
                    .select("search", "text", F.xxhash64("search").alias("number")))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod("number", F.lit(blocks)) == block)
        texts: dict[int, bytes] = defaultdict(bytes)
        for row in own.select("number", "text").collect():
            texts[row["number"]] += b" " + row["text"]
        found.append(search_block(rows, list(texts.items()), top))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    names = asked.select("number", "search").distinct()
    return ranked.join(names, "number").select(
        F.col("search").alias(search_id), "rank", F.col("id").alias(id_column), "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(table_path(tables_dir, "documents")),
                  spark.read.parquet(table_path(tables_dir, "benchmark")))
