"""Removal of lines that occur again, word for word or nearly so, anywhere in a corpus.

Lines are normalised to their lower-case words.  Equal lines are one from the
start; distinct ones are similar if few of their words need an edit.  An edit
changes three runs of three neighbouring words at most, so similar lines have
many runs in common, and some of them are among the first of both lines in any
fixed order of all runs.  Lines are therefore looked up by their first runs,
in an order that begins with runs of rare words, as many as make it certain
that similar lines meet.  In a large corpus most pairs of words occur in many
lines, but few runs of three do, so chance seldom brings other lines together.
Very short lines may have no run of three in common, and are looked up by
pairs.  What meets is verified by the edit similarity of the words.

Lines that share a run with many others are first compared with one of those.
Lines that this puts in one group need no further comparison; all others are
compared in full.  One occurrence of each connected group stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from climetric.llm.components import connected_components
from climetric.llm.stored import stored

WORDS = re.compile(r"[^\W_]+")
#: A key shared by more lines than this is first searched through one of them.
CROWD = 16
#: Keys that similar lines have in common at least; very short ones may have fewer, and long ones have more.
MEETINGS = 3
#: Words in a run; longer ones would be rarer, but similar lines may have none of them in common.
LONGEST_RUN = 3
MOST_MEETINGS = 64
#: Usual words that are told apart from rare ones.
USUAL_WORDS = 65_536
#: Usual runs that are told apart from rare ones: phrases may be usual though none of their words is.
USUAL_RUNS = 262_144
RUNS_AT_ONCE = 4_000_000
OFTEN = 4  # among so many runs
MOST_BROADCAST = 1_000_000  # rows of one long
TEXT_AT_ONCE = 500_000  # characters
LINES_A_RANGE = 50_000  # for each range of keys that is searched at once
FACTOR = 0x9E3779B97F4A7C15


@cache
def _character_codes() -> np.ndarray:
    """A number for every character that words consist of, 0 for all others."""
    codes = np.zeros(0x110000, "u8")
    for word in WORDS.finditer("".join(map(chr, range(0x110000)))):
        codes[word.start():word.end()] = np.arange(word.start() + 1, word.end() + 1)
    codes *= np.uint64(FACTOR)
    return codes ^ codes >> np.uint64(29)


def _slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of slices of ``values``: equal slices have equal ones, wherever they stand."""
    def powers(base: int) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(len(values), base, "u8")))

    sums = np.append(np.uint64(0), np.add.accumulate(values * powers(FACTOR)[:-1]))
    found = (sums[ends] - sums[starts]) * powers(pow(FACTOR, -1, 1 << 64))[starts]
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def normalised_lines(texts: list[str | None], least_words: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Lines of ``least_words`` lower-case words or more, and the hashes of all words of the texts.

    A line has the number of its text, its own number in it, the hash of its words and where they start and end.
    """
    characters = np.frombuffer("\n".join(t or "" for t in texts).lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = _character_codes()[characters]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    words = _slice_hashes(codes, edges[::2], edges[1::2])

    n_lines = np.array([(t or "").count("\n") + 1 for t in texts])
    first = np.cumsum(n_lines) - n_lines
    breaks = np.flatnonzero(characters == ord("\n"))
    ends = np.append(np.searchsorted(edges[::2], breaks), len(words))
    starts = np.append(0, ends[:-1])
    row = np.repeat(np.arange(len(texts)), n_lines)
    lines = pd.DataFrame({"row": row, "line_no": np.arange(len(row)) - first[row], "start": starts, "end": ends,
                          "text_hash": _slice_hashes(words, starts, ends).view("i8")})
    return lines[ends - starts >= least_words], words


def _broadcast_if_few(table: DataFrame) -> DataFrame:
    """A narrow table, marked for broadcast while it has few rows; joins with larger ones shuffle."""
    return F.broadcast(table) if table.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else table


def _line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """One row for each line: an id, the hash of its text and its word hashes, so that texts are read once.

    ``again`` marks lines that stand earlier in the same text.  ``low`` and ``high`` tell for 128 classes of words
    whether the line has an odd number of them.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["text"].str.len().fillna(0).cumsum() // TEXT_AT_ONCE
            yield from (part for _, part in batch.groupby(place.to_numpy()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches):
            lines, hashes = normalised_lines(part["text"].tolist(), least_words)
            again = lines.duplicated(["row", "text_hash"]).to_numpy()
            start, end = lines["start"].to_numpy(), lines["end"].to_numpy()
            short = hashes.astype("<u4").tobytes()
            bit, upper = np.uint64(1) << (hashes & np.uint64(63)), (hashes & np.uint64(64)) > 0
            odd = (np.append(np.uint64(0), np.bitwise_xor.accumulate(np.where(half, bit, np.uint64(0))))
                   for half in (~upper, upper))
            low, high = ((x[end] ^ x[start]).view("i8") for x in odd)
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy()[lines["row"]], "line_no": lines["line_no"],
                "text_hash": lines["text_hash"], "again": again,
                "words": [b"" if x else short[4 * a:4 * b] for a, b, x in zip(start, end, again, strict=True)],
                "low": low, "high": high})

    read_lines = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()).mapInPandas(
        read, "doc_id long, line_no int, text_hash long, again boolean, words binary, low long, high long")
    return stored(read_lines.withColumn("line", F.monotonically_increasing_id()))


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Levenshtein distance of two sequences, a bit-parallel column at a time."""
    for _ in range(2):  # what both begin with, and then what both end with, costs nothing
        least = min(len(a), len(b))
        differ = np.flatnonzero(a[:least] != b[:least])
        same = differ[0] if len(differ) else least
        a, b = a[same:][::-1], b[same:][::-1]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for y in b.tolist():
        match = where.get(y, 0)
        flat = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(flat | up) & full, up & flat
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(flat | rise) & full, rise & flat
    return distance


def least_edits(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """A lower bound for the edit distance of each two lines: every word that the other doesn't have takes an edit."""
    def placed(lines: list[bytes]) -> np.ndarray:
        pair = np.repeat(np.arange(len(lines), dtype="u8"), [len(w) // 4 for w in lines])
        return pair << 32 | np.frombuffer(b"".join(lines), "<u4")

    a, b = placed(first), placed(second)
    return np.maximum(*(np.bincount((x[~np.isin(x, y)] >> 32).astype(int), minlength=len(first))
                        for x, y in ((a, b), (b, a))))


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines whose words are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                first, second = part["words_a"].tolist(), part["words_b"].tolist()
                most = (1 - similarity) * np.maximum([len(x) // 4 for x in first], [len(y) // 4 for y in second]) + 1e-9
                kept = least_edits(first, second) <= most
                for i in np.flatnonzero(kept):
                    kept[i] = edit_distance(np.frombuffer(first[i], "<u4"), np.frombuffer(second[i], "<u4")) <= most[i]
                yield part.loc[kept, ["a", "b"]]

    pairs = stored(pairs)
    wanted = _broadcast_if_few(stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()))
    words = lines.select("line", "words").join(wanted, "line", "left_semi")
    return stored(
        pairs.join(words.select(F.col("line").alias("a"), F.col("words").alias("words_a")), "a")
        .join(words.select(F.col("line").alias("b"), F.col("words").alias("words_b")), "b")
        .mapInPandas(check, "a long, b long"))


def _usual_words(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words found most often in all lines, ascending, and the logarithms of their counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, n = np.unique(np.frombuffer(b"".join(batch["words"]), "<u4"), return_counts=True)
            yield pd.DataFrame({"word": word.astype("i8"), "n": n})

    found = (lines.select("words").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .filter(F.col("n") > 3).orderBy(F.desc("n")).limit(USUAL_WORDS).collect())
    found.sort()
    return (np.array([r["word"] for r in found], dtype="u4"),
            np.log2(np.array([r["n"] for r in found], dtype=float)).astype("u8"))


def _run_keys(words: np.ndarray, starts: np.ndarray, run: int) -> np.ndarray:
    """48-bit hashes of the ``run`` words that begin at each of ``starts``."""
    key = np.full(len(starts), run, "u8")
    for i in range(run):
        key = (key ^ key >> np.uint64(31)) * np.uint64(FACTOR) + words[starts + i]
    return (key ^ key >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)


def _usual_runs(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the longest runs found most often, ascending, and the logarithms of their counts.

    The runs of all lines are counted, many lines at once; what is rare among those is left out of the sums.
    """
    def keys(words: list[bytes]) -> np.ndarray:
        found, ends = np.frombuffer(b"".join(words), "<u4"), np.cumsum([len(w) // 4 for w in words])
        inside = np.ones(len(found) + LONGEST_RUN, bool)
        for i in range(1, LONGEST_RUN):
            inside[np.maximum(ends - i, 0)] = False
        return _run_keys(found, np.flatnonzero(inside[:max(len(found) - LONGEST_RUN + 1, 0)]), LONGEST_RUN)

    def often(parts: list[np.ndarray]) -> pd.DataFrame:
        key, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"run": key.astype("i8"), "n": n})[n >= OFTEN]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[np.ndarray] = []
        for batch in batches:
            parts.append(keys(batch["words"].tolist()))
            if sum(map(len, parts)) >= RUNS_AT_ONCE:
                yield often(parts)
                parts = []
        if parts:
            yield often(parts)

    found = (lines.select("words").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n")).limit(USUAL_RUNS).toArrow())
    run, n = (found[c].to_numpy() for c in ("run", "n"))
    order = np.argsort(run)
    return run[order].astype("u8"), np.log2(n[order]).astype("u8")


def _weights(keys: np.ndarray, usual: tuple[np.ndarray, np.ndarray], more: int = 0) -> np.ndarray:
    """The weight of each key, and ``more``, if it is a usual one; else 0."""
    if not len(usual[0]):
        return np.zeros(len(keys), "u8")
    at = np.minimum(np.searchsorted(usual[0], keys), len(usual[0]) - 1)
    return np.where(usual[0][at] == keys, usual[1][at] + np.uint64(more), np.uint64(0))


def most_edits(n_words: np.ndarray, similarity: float) -> np.ndarray:
    """Edits that leave a line of so many words similar."""
    return ((1 - similarity) * n_words + 1e-9).astype(int)


def common_runs(sizes: np.ndarray, similarity: float, run: int) -> np.ndarray:
    """Runs of ``run`` words that lines of so many words share at least with every similar line that isn't shorter."""
    lengths = np.arange(int(sizes.max(initial=0) / similarity) + 100)
    common = lengths - run + 1 - run * most_edits(lengths, similarity)
    return np.minimum.accumulate(common[::-1])[::-1][sizes]


def run_lengths(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Words in the longest runs that lines of so many words surely share with similar ones that aren't shorter."""
    found = np.ones(len(sizes), int)
    for run in range(2, LONGEST_RUN + 1):
        if run * (1 - similarity) < 1:  # else long lines may have none in common
            found[common_runs(sizes, similarity, run) > 0] = run
    return found


def meetings(common: np.ndarray) -> np.ndarray:
    """Keys that similar lines share if they have so many runs in common: long lines share some by chance."""
    return np.clip(common // 6, np.clip(common, 1, MEETINGS), MOST_MEETINGS)


def asked_meetings(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Keys that lines of so many words share at least with every similar line that isn't shorter."""
    lengths = run_lengths(sizes, similarity)
    return meetings(np.choose(lengths - 1, [common_runs(sizes, similarity, run) for run in range(1, LONGEST_RUN + 1)]))


def first_runs(words: list[bytes], usual: tuple[np.ndarray, np.ndarray], usual_runs: tuple[np.ndarray, np.ndarray],
               similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``words`` and key of each run of words that a line is looked up by.

    Two similar lines have as many keys in common as ``asked_meetings`` tells for the shorter one.
    ``words`` holds the word hashes of at most 1,024 lines.
    """
    sizes = np.array([len(w) // 4 for w in words])
    longest = run_lengths(sizes, similarity)
    shortest = run_lengths(np.ceil(similarity * sizes - 1e-9).astype(int), similarity)  # of the shortest similar lines
    found = np.frombuffer(b"".join(words), "<u4")
    line = np.repeat(np.arange(len(words), dtype="u8"), sizes)
    rank = _weights(found, usual)

    lines, keys = [], []
    for run in range(shortest.min(), longest.max() + 1):
        common = common_runs(sizes, similarity, run)
        n_first = np.where((shortest <= run) & (run <= longest), sizes - run + 1 - common + meetings(common), 0)
        starts = np.flatnonzero((line == np.append(line[run - 1:], np.full(run - 1, len(words), "u8")))
                                & (n_first > 0)[line.astype(int)])
        key = _run_keys(found, starts, run)
        # 0 to 31 by how usual the words are, more if the whole run is usual.
        rare = np.minimum(sum(rank[starts + i] for i in range(run)) * np.uint64(6) // np.uint64(5 * run), 31)
        usualness = np.minimum(np.maximum(rare, _weights(key, usual_runs, 32)), 63)
        # From the top: 10 bits of the line, 6 of how usual the run is, 48 of its hash.
        order = np.sort(line[starts] << 54 | usualness << 48 | key)
        row, at = (order >> 54).astype(int), np.arange(len(order))
        new = np.append(True, order[1:] != order[:-1])[:len(order)]
        again = at - np.maximum.accumulate(np.where(new, at, 0))  # a run found twice counts as two
        first = at - np.searchsorted(row, np.arange(len(words)))[row] < n_first[row]
        lines.append(row[first])
        keys.append((order + again.astype("u8") * np.uint64(0x1E3779B97F4A7C15) & np.uint64((1 << 48) - 1))[first])
    return np.concatenate(lines), np.concatenate(keys).view("i8")


def _packed(lines: np.ndarray) -> bytes:
    """Ascending ids as the bytes of their differences, the high ones together, which compress to next to nothing."""
    return np.diff(lines, prepend=0).astype("<i8").view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, "u1").reshape(8, -1).T.copy().view("<i8").ravel())


def _together(size: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each two rows in groups of ``size`` that begin at ``starts``."""
    a, b = np.triu_indices(size, 1)
    return np.add.outer(starts, a).ravel(), np.add.outer(starts, b).ravel()


def _meetings(lines: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, asked, block)`` for each two lines of like size with a key in common; similar ones have ``asked``.

    For keys of many lines, ``block`` stands for the key, and each of its lines ``b`` comes with the first one only.
    Nearly all keys belong to one line alone, so they are sent in packed form, a range of them to each place.
    """
    usual, usual_runs = _usual_words(lines), _usual_runs(lines)
    bits = min((lines.count() // LINES_A_RANGE).bit_length(), 16)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("line")
            found = [first_runs(batch["words"].iloc[at:at + 1024].tolist(), usual, usual_runs, similarity)
                     for at in range(0, len(batch), 1024)]
            if not found:
                continue
            row = np.concatenate([row + 1024 * i for i, (row, _) in enumerate(found)])
            key = np.concatenate([k for _, k in found])
            part = key >> 32 & (1 << bits) - 1
            order = np.argsort(part, kind="stable")
            row, key, part = row[order], key[order].astype("<u4"), part[order]
            size = np.minimum(batch["words"].map(len).to_numpy() // 4, 0xFFFF).astype("<u2")[row]
            line = batch["line"].to_numpy()[row]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ranges = list(pairwise([*starts, len(part)]))
            yield pd.DataFrame({"part": part[starts], "keys": [key[a:b].tobytes() for a, b in ranges],
                                "lines": [_packed(line[a:b]) for a, b in ranges],
                                "sizes": [size[a:b].tobytes() for a, b in ranges]})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        key, line = np.frombuffer(b"".join(rows["keys"]), "<u4"), np.concatenate([_unpacked(x) for x in rows["lines"]])
        order = np.lexsort((line, key))
        key, line, size = key[order], line[order], np.frombuffer(b"".join(rows["sizes"]), "<u2")[order].astype(int)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        n = np.diff(np.append(starts, len(key)))
        few = [_together(size, starts[n == size]) for size in range(2, CROWD + 1)]
        crowded = np.flatnonzero(np.repeat(n, n) > CROWD)
        a = np.concatenate([*(x for x, _ in few), np.repeat(starts, n)[crowded]])
        b = np.concatenate([*(y for _, y in few), crowded])
        asked = asked_meetings(size, similarity)
        asked = np.where(np.arange(len(b)) < len(b) - len(crowded), np.minimum(asked[a], asked[b]), asked[b])
        block = pd.array(rows["part"].iloc[0] << 32 | key[b].astype("i8"), "Int64")
        block[:len(b) - len(crowded)] = pd.NA
        near = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]) - 1e-9
        return pd.DataFrame({"a": line[a], "b": line[b], "asked": asked, "block": block})[near | ~block.isna()]

    return stored(lines.select("line", "words").mapInPandas(look_up, "part long, keys binary, lines binary, sizes binary")
                  .groupBy("part").applyInPandas(meet, "a long, b long, asked int, block long"))


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all similar lines of ``lines(line, words, low, high)``."""
    measures = lines.select("line", (F.octet_length("words") / 4).cast("int").alias("size"), "low", "high")

    def named(rows: DataFrame, name: str, *others: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(name if c == "line" else f"{name}_{c}") for c in rows.columns if c not in others),
                           *others)

    def alike() -> Column:
        """Whether lines may be similar by their sizes and words: an edit changes the parity of two word classes at most."""
        longest = F.greatest("a_size", "b_size")
        changed = sum(F.bit_count(F.col(f"a_{half}").bitwiseXOR(F.col(f"b_{half}"))) for half in ("low", "high"))
        return ((F.least("a_size", "b_size") >= similarity * longest - 1e-9)
                & (changed <= 2 * F.floor((1 - similarity) * longest + 1e-9)))

    def verified(pairs: DataFrame) -> DataFrame:
        return _verified(pairs.join(named(measures, "a"), "a").join(named(measures, "b"), "b").filter(alike())
                         .select("a", "b"), lines, similarity)

    met = _meetings(lines, similarity)
    crowded = met.filter(F.col("block").isNotNull())
    links = verified(crowded.filter(F.col("a") != F.col("b")).select("a", "b").distinct())

    # Lines in one group with the line that their key is searched through needn't be compared with each other.
    groups = _broadcast_if_few(stored(connected_components(links)))

    def with_groups(pairs: DataFrame) -> DataFrame:
        return (pairs.join(groups.toDF("a", "a_group"), "a", "left").join(groups.toDF("b", "b_group"), "b", "left")
                .withColumn("a_group", F.coalesce("a_group", "a")).withColumn("b_group", F.coalesce("b_group", "b")))

    grouped = with_groups(crowded).select("block", F.col("b").alias("line"), F.col("b_group").alias("group"), "asked",
                                          (F.col("a_group") != F.col("b_group")).alias("apart"))
    open_blocks = _broadcast_if_few(stored(grouped.filter("apart").select("block").distinct()))
    left = grouped.join(open_blocks, "block", "left_semi").join(measures, "line").repartition("block")
    # One condition on both sides: they read the same exchange, and only lines that may be similar leave the join.
    others = (named(left, "a", "block").join(named(left, "b", "block"), "block")
              .filter(F.when(F.col("a_apart") & (~F.col("b_apart") | (F.col("a") < F.col("b")))
                             & (F.col("a_group") != F.col("b_group")), alike()).otherwise(False)))
    others = others.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                           F.least("a_asked", "b_asked").alias("asked"))
    pairs = (met.filter(F.col("block").isNull()).select("a", "b", "asked").unionByName(others)
             .groupBy("a", "b").agg(F.count("*").alias("n"), F.min("asked").alias("asked"))
             .filter((F.col("n") >= F.col("asked")) & (F.col("a") != F.col("b"))))
    return links.unionByName(verified(with_groups(pairs).filter(F.col("a_group") != F.col("b_group")).select("a", "b")))


def repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, line_no)`` of every line to remove; lines count from 0.

    The first occurrence of each group, by document and line, isn't listed.
    """
    lines = _line_table(docs, least_words)
    counted = lines.filter(~F.col("again")).groupBy("text_hash").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    repeated = _broadcast_if_few(stored(counted.filter(F.col("n") > 1).select("text_hash", "first_id")))
    firsts = (lines.filter(~F.col("again")).join(repeated, "text_hash", "left")
              .filter(F.col("first_id").isNull() | (F.col("first_id") == F.col("doc_id"))))
    groups = _broadcast_if_few(stored(connected_components(
        similar_lines(firsts.select("line", "words", "low", "high"), similarity)).withColumnRenamed("node", "line")))
    grouped = stored(firsts.select("line", "text_hash", "doc_id", "line_no").join(groups, "line"))
    kept = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"))
    dropped = _broadcast_if_few(stored(
        grouped.join(kept, "component").filter(F.struct("doc_id", "line_no") != F.col("kept"))
        .select("text_hash", F.lit(True).alias("dropped"))))
    return (lines.select("doc_id", "line_no", "text_hash", "again")
            .join(repeated, "text_hash", "left").join(dropped, "text_hash", "left")
            .filter(F.col("again") | (F.col("first_id") != F.col("doc_id")) | F.col("dropped"))
            .select("doc_id", "line_no"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)

    return pd.Series([cut(t, n) for t, n in zip(texts, removed, strict=True)], dtype=object)


def remove_repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without lines that occur elsewhere before, or earlier in the same text.

    All columns and rows stay; only ``text`` changes, and becomes empty where
    nothing is left of it.  Lines under ``least_words`` words are never removed.
    A null text stays null.  ``doc_id`` is unique; rows without one stay as they are.
    """
    removed = stored(repeated_lines(docs, least_words, similarity))
    gone = removed.groupBy(F.col("doc_id").alias("changed_id")).agg(F.collect_list("line_no").alias("gone_lines"))
    if removed.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        gone = F.broadcast(gone)
    joined = docs.join(gone, docs["doc_id"] == gone["changed_id"], "left")
    return joined.select(*(
        _without_lines(docs["text"], gone["gone_lines"]).alias(c) if c == "text" else docs[c] for c in docs.columns))
