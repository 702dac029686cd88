"""Retrieval over chunks and stored vectors: exact top-k, hybrid search, embeddings, language id.

Exact nearest neighbours compare every vector with every other one, so
vectors are dealt into hash blocks; each (query block, candidate block)
pair is one group, scored as one matrix product in NumPy, and only each
query's best ``k`` per candidate block leave the group before the final
merge. Memory per group is bounded by the block size, not by the data.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qanat.functions.batches import in_parts
from qanat.operators import gazette, insights
from qanat.session import work_dir
from qanat.sources.stores import VersionedTable

BLOCK_ROWS = 4096
#: Queries of a block whose scores are held at once.
QUERIES_AT_ONCE = 256

NEIGHBOURS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Vectors with no NULL or NaN element and a non-zero norm: (id, dim, v)."""
    v = F.col(vec_col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    norm2 = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return (embeddings.filter(v.isNotNull() & ~bad)
            .filter(norm2 > 0)
            .select(F.col(id_col).alias("id"), F.size(v).alias("dim"), v.alias("v")))


def _block_top_k(k: int):
    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "neighbor_id": [], "score": []})
        qv = np.array(q["v"].tolist(), dtype=np.float64)
        cv = np.array(c["v"].tolist(), dtype=np.float64)
        qid = q["id"].to_numpy(np.int64)
        cid = c["id"].to_numpy(np.int64)
        q_norm, c_norm = np.linalg.norm(qv, axis=1), np.linalg.norm(cv, axis=1)
        out_q, out_c, out_s = [], [], []
        kth = len(cid) - min(k, len(cid))
        for at in range(0, len(qid), QUERIES_AT_ONCE):
            own = slice(at, at + QUERIES_AT_ONCE)
            s = (qv[own] @ cv.T) / np.outer(q_norm[own], c_norm)
            s[qid[own, None] == cid[None, :]] = -np.inf
            edge = np.partition(s, kth, axis=1)[:, kth]
            for i, query in enumerate(qid[own]):
                near = np.flatnonzero(s[i] >= edge[i])  # the k best and ties with the last of them
                order = near[np.lexsort((cid[near], -s[i, near]))]
                keep = [j for j in order[:k] if np.isfinite(s[i, j])]
                out_q.extend([query] * len(keep))
                out_c.extend(cid[keep])
                out_s.extend(s[i, keep])
        return pd.DataFrame({"query_id": np.array(out_q, np.int64), "neighbor_id": np.array(out_c, np.int64),
                             "score": np.array(out_s, np.float64)})
    return score


def semantic_search_topk(embeddings: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most cosine-similar other vectors of the same length, per vector.

    Ranks 1..k by score, ties to the smaller id. Columns: query_id, rank, neighbor_id, score.
    """
    u = usable_vectors(embeddings)
    n = u.count()
    blocks = max(1, math.ceil(n / block_rows))
    u = u.withColumn("blk", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    all_blocks = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = u.select("id", "dim", "v", F.col("blk").alias("qb"), F.explode(all_blocks).alias("cb"))
    cands = u.select("id", "dim", "v", F.col("blk").alias("cb"), F.explode(all_blocks).alias("qb"))
    best = (queries.groupBy("dim", "qb", "cb")
            .cogroup(cands.groupBy("dim", "qb", "cb"))
            .applyInPandas(_block_top_k(k), NEIGHBOURS))
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbor_id")
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score"))


# Language identification: Gaussian naive Bayes on script shares.

LANG_FEATURES = {
    "arabic": "[\\x{0600}-\\x{06FF}\\x{FB50}-\\x{FDFF}\\x{FE70}-\\x{FEFF}]",
    "latin": "[A-Za-z]",
    "accented": "[\\x{00C0}-\\x{00D6}\\x{00D8}-\\x{00F6}\\x{00F8}-\\x{024F}]",
    "digit": "[0-9\\x{0660}-\\x{0669}]",
}


def _features(df: DataFrame, text: str) -> DataFrame:
    n = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    cols = [(F.char_length(F.regexp_replace(text, "[^" + pat[1:], "")) / n).alias(f"f_{name}")
            for name, pat in LANG_FEATURES.items()]
    return df.select("*", *cols)


def language_identification(cleaned: DataFrame, text: str = "cleaned_text",
                            var_floor: float = 1e-4) -> tuple[DataFrame, float | None]:
    """Learn Arabic versus French from catalog languages; label every document with text.

    Training uses documents with an even id and a label ('ar' or 'fr' after
    lower-casing); the model is a Gaussian naive Bayes over the shares of
    Arabic, Latin, accented and digit characters, fitted with one grouped
    aggregate. Returns (id, label, predicted) and the accuracy on labelled
    odd ids.
    """
    d = cleaned.filter(F.col(text).isNotNull()).withColumn("label", F.lower("language"))
    known = F.col("label").isin("ar", "fr")
    feats = [f"f_{k}" for k in LANG_FEATURES]
    shares = _features(d, text).select("id", "label", *feats)
    path = work_dir(cleaned.sparkSession, "character-shares")
    shares.write.parquet(path)  # read to learn, to test and to label, so that the text is built once
    d = cleaned.sparkSession.read.schema(shares.schema).parquet(path)
    train = d.filter(known & (F.col("id") % 2 == 0))
    model = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m_{f}") for f in feats],
        *[F.var_pop(f).alias(f"v_{f}") for f in feats]).collect()
    if not model:
        raise ValueError("no labelled training documents")
    total = sum(r["n"] for r in model)
    scores = {}
    for r in model:
        s = F.lit(math.log(r["n"] / total))
        for f in feats:
            var = max(r[f"v_{f}"] or 0.0, var_floor)
            s = s - F.lit(0.5 * math.log(2 * math.pi * var)) - (F.col(f) - F.lit(r[f"m_{f}"])) ** 2 / F.lit(2 * var)
        scores[r["label"]] = s
    labels = sorted(scores)
    pred = F.lit(labels[0])
    best = scores[labels[0]]
    for lab in labels[1:]:
        pred = F.when(scores[lab] > best, F.lit(lab)).otherwise(pred)
        best = F.greatest(best, scores[lab])
    out = d.select("id", "label", pred.alias("predicted"))
    held = out.filter(known & (F.col("id") % 2 == 1)).agg(
        F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    return out, held


# Chunk embeddings with a pluggable encoder.

EMBEDDING_DIM = 256


@functools.lru_cache(maxsize=1 << 16)
def _word_places(word: str, dim: int) -> np.ndarray:
    """Where a word counts one half each: twice for itself, once for each trigram."""
    import xxhash

    padded = f"<{word}>"
    return np.array([xxhash.xxh32_intdigest(word) % dim] * 2
                    + [xxhash.xxh32_intdigest(padded[j:j + 3], seed=1) % dim for j in range(len(padded) - 2)])


def hashing_encoder(texts: list[str], dim: int = EMBEDDING_DIM) -> np.ndarray:
    """A dependency-free multilingual encoder: hashed word and character-trigram counts, L2-normalised.

    Replace it with a real sentence encoder by passing ``encoder=`` to
    ``refresh_chunk_embeddings``; the Spark job is the same.
    """
    out = np.zeros((len(texts), dim), dtype=np.float32)
    for i, t in enumerate(texts):
        places = [_word_places(w, dim) for w in (t or "").split(" ") if w]
        if not places:
            continue
        out[i] = np.bincount(np.concatenate(places), minlength=dim) * 0.5
        norm = np.linalg.norm(out[i])
        if norm > 0:
            out[i] /= norm
    out[~out.any(axis=1), 0] = 1  # a text without words has a direction of its own
    return out


EMBEDDINGS = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def encode_chunks(chunks: DataFrame, encoder=hashing_encoder) -> DataFrame:
    """(chunk_id, embedding) for every chunk, encoded in Arrow batches."""
    def run(batches):
        for b in in_parts(batches, "text"):
            texts = b.column("text").to_pylist()
            vecs = encoder(texts)
            emb = pa.array([v.tolist() for v in vecs], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([b.column("chunk_id"), emb], names=["chunk_id", "embedding"])

    return chunks.select("chunk_id", "text").mapInArrow(run, EMBEDDINGS)


def refresh_chunk_embeddings(spark: SparkSession, chunks: DataFrame, table_path: str,
                             encoder=hashing_encoder) -> DataFrame:
    """Embed only chunk ids not yet in the embeddings table, append them, return the table."""
    table = VersionedTable(spark, table_path, EMBEDDINGS)
    todo = chunks.join(table.read().select("chunk_id"), "chunk_id", "left_anti")
    table.append(encode_chunks(todo, encoder))
    return table.read()


def refresh_vector_index(chunks: DataFrame, vectors: DataFrame, encoder=None, dim: int = 32) -> DataFrame:
    """The stored chunk vectors brought in line with ``chunks``: doc_id, chunk_index, embedding, is_new.

    A usable stored vector stays as it is. Chunks without one are encoded, and vectors whose chunk is gone
    are left out, so a refresh of the result encodes nothing. ``encoder`` maps a list of texts to vectors.
    """
    chunks = chunks.select("chunk_id", F.col("doc_id").cast("long").alias("doc_id"), "chunk_index", "text")
    place = F.struct("doc_id", "chunk_index")
    stored = usable_vectors(vectors.dropDuplicates(["doc_id", "chunk_index"]).withColumn("place", place), "place").select(
        "id.doc_id", "id.chunk_index", F.col("v").alias("embedding"))
    kept = chunks.drop("text").join(stored, ["doc_id", "chunk_index"]).withColumn("is_new", F.lit(False))
    missing = chunks.join(stored, ["doc_id", "chunk_index"], "left_anti")
    # The place goes through the encoder as its id, so the texts need not be joined to their vectors.
    todo = missing.select(F.concat_ws("_", "doc_id", "chunk_index").alias("chunk_id"), "text")
    of = F.split("chunk_id", "_")
    fresh = encode_chunks(todo, encoder or functools.partial(hashing_encoder, dim=dim)).select(
        of[0].cast("long").alias("doc_id"), of[1].cast("int").alias("chunk_index"), "embedding", F.lit(True).alias("is_new"))
    return kept.select(*fresh.columns).unionByName(fresh)


def question_legal_basis(retrieved: DataFrame, chunks: DataFrame, gazette_texts: DataFrame) -> DataFrame:
    """The published laws and decrees that the chunks retrieved for each question cite.

    Columns: question_id, text_id, best_rank and n_chunks of the chunks that cite the text, kind, number, title.
    """
    texts = chunks.join(retrieved.select("chunk_id").distinct(), "chunk_id", "left_semi")
    cited = gazette.citation_resolution(
        insights.citation_extraction(texts.select(F.col("chunk_id").alias("id"), F.col("text").alias("cleaned_text"))), gazette_texts)
    named = cited.filter("text_id is not null").select(F.col("id").alias("chunk_id"), "text_id").distinct()
    basis = (retrieved.select("question_id", "rank", "chunk_id").join(named, "chunk_id").groupBy("question_id", "text_id")
             .agg(F.min("rank").alias("best_rank"), F.count(F.lit(1)).alias("n_chunks")))
    return basis.join(gazette.texts_once(gazette_texts).select("text_id", "kind", "number", "title"), "text_id").select(
        "question_id", "text_id", "best_rank", "n_chunks", "kind", "number", "title")


# Hybrid retrieval: vector similarity and keywords, filtered by metadata.

RETRIEVED = "question_id long, chunk_id string, doc_id long, score double, similarity double, keywords double"
#: Questions that are sent to the chunks together, and those scored at once.
QUESTION_BLOCK, QUESTIONS_AT_ONCE = 4096, 256
#: Pairs of question and chunk that are scored exactly at once.
PAIRS_AT_ONCE = 1 << 16


def _words(text) -> "F.Column":
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _count_terms(terms: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's number of words, and the places in ``terms`` of those it has, with their counts."""
    for b in in_parts(batches, "words"):
        length = pc.fill_null(pc.list_value_length(b["words"]), 0).to_numpy(zero_copy_only=False)
        term = pc.fill_null(pc.index_in(b["words"].flatten(), value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(length)), length)[term >= 0]
        pairs, n = np.unique(row * max(len(terms), 1) + term[term >= 0], return_counts=True)
        row, term = np.divmod(pairs, max(len(terms), 1))
        starts = pa.array(np.searchsorted(row, np.arange(len(length) + 1)), pa.int32())
        added = {"length": pa.array(length, pa.int32()), "terms": pa.ListArray.from_arrays(starts, pa.array(term, pa.int32())),
                 "counts": pa.ListArray.from_arrays(starts, pa.array(n, pa.int32()))}
        kept = [c for c in b.schema.names if c != "words"]
        yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), *added.values()], names=[*kept, *added])


def hybrid_retrieval(chunks: DataFrame, vectors: DataFrame, questions: DataFrame, k: int = 10, alpha: float = 0.5,
                     k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` chunks that answer each question best, by similarity and keywords.

    ``score`` is alpha * similarity + (1 - alpha) * keywords. Similarity is the cosine
    of the stored chunk vector and the question's; 0 without one. Keywords is the BM25
    score as a share of the highest possible one, with document frequencies of the
    chunk's language. Chunks must meet the question's only_language and only_category
    where set.

    The text is read once, to count the words that occur in questions; tasks hold these
    words. Questions are a stated query set: blocks of them are sent to the counts, and
    each partition of chunks returns its best ``k`` for each.
    Columns: question_id, rank, chunk_id, doc_id, score, similarity, keywords.
    """
    spark = chunks.sparkSession
    asked = questions.select("question_id", "embedding", "only_language", "only_category",
                             F.array_distinct(_words("text")).alias("words"))
    terms = pa.array(sorted(r.term for r in asked.select(F.explode("words").alias("term")).distinct().collect()), pa.string())
    texts = chunks.select("chunk_id", F.col("doc_id").cast("long").alias("doc_id"), "chunk_index", "language",
                          F.col("source_type").alias("category"), _words("text").alias("words"))
    counted = texts.mapInArrow(functools.partial(_count_terms, terms), "chunk_id string, doc_id long, chunk_index int, "
                               "language string, category string, length int, terms array<int>, counts array<int>")
    stored = vectors.dropDuplicates(["doc_id", "chunk_index"]).select("doc_id", "chunk_index", "embedding")
    rows = counted.join(stored, ["doc_id", "chunk_index"], "left").drop("chunk_index")
    path = work_dir(spark, "retrieval-chunks")
    rows.write.parquet(path)  # read for the sizes, the document frequencies and each block of questions
    rows = spark.read.schema(rows.schema).parquet(path)

    sizes = {r.language: (r.n, r.length) for r in rows.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"), F.avg("length").alias("length")).collect()}
    found_in = {x: np.zeros(len(terms)) for x in sizes}
    for r in rows.select("language", F.explode("terms").alias("term")).groupBy("language", "term").count().toLocalIterator():
        found_in[r["language"]][r["term"]] = r["count"]
    idf = {x: np.where(df > 0, np.log(1 + (sizes[x][0] - df + 0.5) / (df + 0.5)), 0.0) for x, df in found_in.items()}

    found = None
    n_blocks = asked.count() // QUESTION_BLOCK + 1
    for block in range(n_blocks):
        own = asked.filter(F.pmod(F.xxhash64("question_id"), F.lit(n_blocks)) == block).toPandas()
        best = _Retriever(own, terms, idf, {x: v[1] for x, v in sizes.items()}, k, alpha, k1, b)
        part = rows.mapInPandas(best.search, RETRIEVED)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("question_id").orderBy(F.desc("score"), "chunk_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("question_id", "rank", "chunk_id", "doc_id", "score", "similarity", "keywords"))


class _Retriever:
    """Scores batches of chunks against a block of questions."""

    def __init__(self, questions: pd.DataFrame, terms: pa.Array, idf: dict, lengths: dict, k: int, alpha: float, k1: float, b: float):
        self.lengths, self.k, self.alpha, self.k1, self.b = lengths, k, alpha, k1, b
        self.questions = questions.drop(columns=["words", "embedding"])
        self.vectors = _unit(questions["embedding"])
        # One pair for each word of each question. Terms are numbered anew, so that only those of the block count.
        words = [[] if w is None else list(w) for w in questions["words"]]
        asked = pc.index_in(pa.array([w for own in words for w in own], pa.string()), value_set=terms).to_numpy(zero_copy_only=False)
        self.terms, self.term = np.unique(asked.astype(np.int64), return_inverse=True)
        self.asker = np.repeat(np.arange(len(words)), [len(w) for w in words])
        self.n_askers = np.bincount(self.term, minlength=len(self.terms))
        self.n_words = np.array([len(w) for w in words], np.int64)
        self.first_word, self.most_words = np.cumsum(self.n_words) - self.n_words, max(self.n_words, default=0)
        self.highest = {x: v[self.terms] * (k1 + 1) for x, v in idf.items()}
        self.possible = {x: np.maximum(np.bincount(self.asker, v[self.term], len(words)), 1e-9) for x, v in self.highest.items()}

    def search(self, batches):
        """The best ``k`` chunks of a whole partition for each question."""
        best, edge = None, np.full(len(self.questions), -np.inf)  # the lowest score that is among the best k
        for batch in batches:
            for language in batch["language"].unique():
                own = batch[batch["language"].isna() if language is None else batch["language"] == language]
                found = self._search(own, language, edge)
                if found.empty:
                    continue
                rest = found.iloc[:0]
                if best is not None:
                    changed = best["question"].isin(found["question"].unique())
                    found, rest = pd.concat([best[changed], found]), best[~changed]
                found = (found.sort_values(["question", "score", "chunk_id"], ascending=[True, False, True])
                         .groupby("question").head(self.k))
                last = found.groupby("question")["score"].agg(["size", "min"])
                last = last[last["size"] >= self.k]
                edge[last.index] = last["min"]
                best = pd.concat([rest, found]) if len(rest) else found
        if best is not None:
            best["question_id"] = self.questions["question_id"].to_numpy()[best["question"]]
            yield best[["question_id", "chunk_id", "doc_id", "score", "similarity", "keywords"]]

    def _search(self, chunks: pd.DataFrame, language: str | None, edge: np.ndarray) -> pd.DataFrame:
        """The best ``k`` of the chunks, all of one language, for each question, without those below its ``edge``.

        All pairs get a rough score in single precision. Those that can still be among the best are scored exactly.
        """
        chunks = chunks.sort_values("chunk_id")  # equal scores: the smaller id first
        only = self.questions["only_language"]
        fits = np.flatnonzero(only.isna() | (only == language))
        own = _unit(chunks["embedding"], self.vectors.shape[1])
        row, term, weight = self._weights(chunks, language)
        n = np.bincount(term, minlength=len(self.terms))
        places, share = row * len(self.terms) + term, (1 - self.alpha) / self.possible[language]
        # Frequent words are scored by a matrix product, the others at the places where they occur.
        frequent = n * self.n_askers * 100 > len(chunks) * len(self.questions)
        place = np.cumsum(frequent) - 1 + own.shape[1]
        often = frequent[term]
        parts = np.zeros((own.shape[1] + frequent.sum(), len(chunks)), np.float32)
        parts[:own.shape[1]] = own.T
        parts[place[term[often]], row[often]] = weight[often]
        asks = np.zeros((len(self.questions), len(parts)), np.float32)
        asks[:, :own.shape[1]] = self.alpha * self.vectors
        often_asked = frequent[self.term]
        asks[self.asker[often_asked], place[self.term[often_asked]]] = share[self.asker[often_asked]]
        rare_row, rare_term, rare_weight = row[~often], term[~often], weight[~often]
        by_term = np.argsort(rare_term, kind="stable")
        rare_row, rare_weight = rare_row[by_term], rare_weight[by_term].astype(np.float32)
        n[frequent] = 0
        first = np.cumsum(n) - n
        rare = n[self.term] > 0
        asker, asked = self.asker[rare], self.term[rare]
        # Twice what rounding can add up to in a rough score, as the edge may be a rough score too.
        slack = 2 * (len(parts) + self.most_words + 4) * np.finfo(np.float32).eps * (abs(self.alpha) + abs(1 - self.alpha))
        wanted, category = self.questions["only_category"], chunks["category"]
        others = {c: np.flatnonzero(category != c) for c in wanted.dropna().unique()}

        out = []
        for at in range(0, len(fits), QUESTIONS_AT_ONCE):
            q = fits[at:at + QUESTIONS_AT_ONCE]
            rough = asks[q] @ parts
            here = slice(*np.searchsorted(asker, [q[0], q[-1] + 1]))
            local = np.full(len(self.questions), -1)
            local[q] = np.arange(len(q))
            of, what = local[asker[here]], asked[here]
            of, what = of[of >= 0], what[of >= 0]
            many = n[what]
            posting = np.repeat(first[what] - np.cumsum(many) + many, many) + np.arange(many.sum())
            np.add.at(rough.reshape(-1), np.repeat(of * len(chunks), many) + rare_row[posting],
                      rare_weight[posting] * np.repeat(share[q[of]].astype(np.float32), many))
            for i, c in enumerate(wanted.iloc[q]):
                if c in others:
                    rough[i, others[c]] = -np.inf
            least = edge[q].copy()
            open_ = np.flatnonzero(np.isinf(least))
            if len(open_) and len(chunks) > self.k:
                least[open_] = np.partition(rough[open_], -self.k, axis=1)[:, -self.k]
            least = np.maximum(least - slack, np.finfo(np.float32).min).astype(np.float32)
            i, j = np.divmod(np.flatnonzero(rough >= least[:, None]), len(chunks))
            for part in range(0, len(i), PAIRS_AT_ONCE):
                pairs = slice(part, part + PAIRS_AT_ONCE)
                out.append(self._best(q[i[pairs]], j[pairs], own, places, weight, language, edge))
        if not out:
            return pd.DataFrame({"question": []})
        question, j, score, similarity, keywords = (np.concatenate(x) for x in zip(*out, strict=True))
        return pd.DataFrame({"question": question, "chunk_id": chunks["chunk_id"].to_numpy()[j], "doc_id": chunks["doc_id"].to_numpy()[j],
                             "score": score, "similarity": similarity, "keywords": keywords})

    def _best(self, question: np.ndarray, chunk: np.ndarray, vectors: np.ndarray, places: np.ndarray, weight: np.ndarray,
              language: str | None, edge: np.ndarray) -> tuple[np.ndarray, ...]:
        """Exact scores of pairs, and of these the best ``k`` of each question. ``places`` are ascending: chunk, then term."""
        similarity = np.einsum("ij,ij->i", self.vectors[question], vectors[chunk])
        keywords = np.zeros(len(question))
        if len(places):
            many = self.n_words[question]
            pair = np.repeat(np.arange(len(question)), many)
            word = np.repeat(self.first_word[question] - np.cumsum(many) + many, many) + np.arange(many.sum())
            wanted = chunk[pair] * len(self.terms) + self.term[word]
            at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            keywords = np.bincount(pair, np.where(places[at] == wanted, weight[at], 0.0), len(question)) / self.possible[language][question]
        # Rounded, so that equal chunks have equal scores wherever they are computed.
        score = (self.alpha * similarity + (1 - self.alpha) * keywords).round(12)
        order = np.lexsort((chunk, -score, question))
        order = order[score[order] >= edge[question[order]]]
        rank = np.arange(len(order)) - np.searchsorted(question[order], question[order])
        order = order[rank < self.k]
        return question[order], chunk[order], score[order], similarity[order], keywords[order]

    def _weights(self, chunks: pd.DataFrame, language: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunk, term and BM25 weight of each word of the questions that a chunk has."""
        row = np.repeat(np.arange(len(chunks)), chunks["terms"].map(len))
        term, n = (np.concatenate(chunks[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
        place = np.searchsorted(self.terms, term)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == term[known]
        row, term, n = row[known], place[known], n[known]
        norm = self.k1 * (1 - self.b + self.b * chunks["length"].to_numpy() / max(self.lengths[language] or 0, 1e-9))
        return row, term, self.highest[language][term] * n / (n + norm[row])


def _unit(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors scaled to length 1; zeros for a missing one or one of another width than the widest, or ``width``."""
    if width is None:
        width = max((len(v) for v in vectors if v is not None), default=0)
    out = np.zeros((len(vectors), width))
    usable = [i for i, v in enumerate(vectors) if v is not None and len(v) == width]
    if usable and width:
        out[usable] = np.nan_to_num(np.stack(vectors.iloc[usable].to_numpy()).astype(np.float64))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def retrieval_evaluation(retrieved: DataFrame, questions: DataFrame, relevance: DataFrame) -> DataFrame:
    """How well results cover the documents that assessors expect, per question language.

    Columns: language, n_questions, hit_rate, recall and mrr. Questions without an
    expected document are left out; those without results count as misses.
    """
    expected = relevance.dropDuplicates(["question_id", "doc_id"]).filter("relevant").select("question_id", "doc_id")
    ranks = retrieved.groupBy("question_id", "doc_id").agg(F.min("rank").alias("rank"))
    each = (expected.join(ranks, ["question_id", "doc_id"], "left").groupBy("question_id")
            .agg((F.count("rank") / F.count(F.lit(1))).alias("recall"), F.min("rank").alias("first")))
    return (questions.select("question_id", "language").join(each, "question_id").groupBy("language").agg(
        F.count(F.lit(1)).alias("n_questions"), F.avg(F.col("first").isNotNull().cast("double")).alias("hit_rate"),
        F.avg("recall").alias("recall"), F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr")))
