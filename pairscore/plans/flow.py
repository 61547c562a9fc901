"""The word-association job as composable DataFrame steps.

    records -> parse -> drop stop-word pairs -> decade
            -> c12 per pair, c1 per first word, c2 per second word, n per group
            -> attach c1, c2, n to each pair -> G² -> top k per group

The pair counts feed four consumers (the two marginals, the total and the
first join), so they are aggregated once and saved under the shared folder;
so are the two marginals. Every size of input takes the same joins, which adaptive
execution splits at hot words (see :mod:`pairscore.operators.joins`). The group
totals are broadcast, and top-k limits each task's output before the final shuffle.

Rankings leave out of the joins what can't reach the top (see
:mod:`pairscore.operators.candidates`). In plain text most pairs occur once or
twice, so the joins move few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators import candidates
from pairscore.operators import counts as C
from pairscore.operators import joins as J
from pairscore.operators import ranking as R
from pairscore.operators import records as P
from pairscore.operators import scoring as S
from pairscore.sources import storage
from pairscore.sources.stopwords import stopword_table

GROUP = C.GROUP
PAIR_COLUMNS = ["w1", "w2", "c12", "c1", "c2", "n", "llr"]


def kept_rows(records: DataFrame, stop_lines: DataFrame, keyed: bool = False) -> DataFrame:
    """Parsed corpus records without stop-word pairs, labelled with their decade:
    ``(lang, decade, key, w1, w2, year, match_count)``."""
    parsed = P.parse_records(records, keyed=keyed)
    return P.decade_bucket(P.stopword_filter(parsed, stopword_table(stop_lines)))


def kept_typed_rows(bigrams: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Valid typed pair rows without stop-word pairs, labelled with their decade."""
    valid = P.valid_records(bigrams).drop("volume_count")
    return P.decade_bucket(P.stopword_filter(valid, stopword_table(stop_lines)))


def marginals(pairs: DataFrame, group: list[str] = GROUP) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``c1`` and ``c2`` tables, both saved, and the group totals, all
    computed from the pair counts so that the corpus is read once."""
    first = storage.save_table(C.first_word_counts(pairs, group, count="c12"), "first_word_counts")
    second = storage.save_table(C.second_word_counts(pairs, group, count="c12"), "second_word_counts")
    totals = C.decade_totals(first, group, count="c1")
    return first, second, totals if _few(group) else storage.save_table(totals, "group_totals")


def _few(group: list[str]) -> bool:
    """Whether there are few enough groups to send their totals to every task."""
    return set(group) <= set(GROUP)


def saved_pair_counts(rows: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Pair counts, aggregated once and saved (see :func:`storage.save_table`).

    The pair counts feed the two marginals, the totals and both joins; saving
    them once means the corpus is parsed and aggregated exactly once, however
    the later plan is shaped.
    """
    return storage.save_table(C.pair_counts(rows, group), "pair_counts")


def with_marginals(pairs: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Saved pair counts with ``c1, c2`` and ``n`` attached."""
    return _attached(pairs, marginals(pairs, group), group)


def _attached(pairs: DataFrame, counts: tuple[DataFrame, DataFrame, DataFrame], group: list[str]) -> DataFrame:
    """Pairs with the counts of their words and group, as :func:`marginals` gives them."""
    first, second, totals = counts
    with_c2 = J.join_second_word(J.join_first_word(pairs, first, group), second, group)
    counted = J.join_decade_total(with_c2, totals, group, bounded=_few(group))
    return counted.select(*group, "w1", "w2", "c12", "c1", "c2", "n")


def counted_pairs(rows: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Every pair of a group with ``c12, c1, c2`` and ``n`` attached."""
    return with_marginals(saved_pair_counts(rows, group), group)


def scored_pairs(rows: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Every pair of a group with its counts and G² score ``llr``."""
    return S.with_llr(counted_pairs(rows, group))


def ranked(scored: DataFrame, group: list[str] = GROUP, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` best pairs per group in the result layout
    ``(group..., rank, w1, w2, c12, c1, c2, n, llr)``."""
    best = R.top_k(scored, group, k)
    return best.select(*group, "rank", *PAIR_COLUMNS)


def possible_pairs(pairs: DataFrame, counts: tuple[DataFrame, DataFrame, DataFrame], group: list[str], k: int) -> DataFrame:
    """The saved pairs that can be among the ``k`` best of their group; the others can't."""
    frequent = storage.save_table(candidates.most_frequent(pairs, group, k), "frequent_pairs")
    limits = candidates.limits(S.with_llr(_attached(frequent, counts, group)), *counts[:2], group, k)
    possible = candidates.possible_pairs(pairs, *counts[:2], storage.save_table(limits, "score_limits"), group)
    return storage.save_table(possible, "possible_pairs")


def top_pairs(rows: DataFrame, group: list[str] = GROUP, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` most strongly associated pairs of each group."""
    pairs = saved_pair_counts(rows, group)
    counts = marginals(pairs, group)
    possible = possible_pairs(pairs, counts, group, k)
    return ranked(S.with_llr(_attached(possible, counts, group)), group, k)


def top_text_pairs(rows: DataFrame, group: list[str] = GROUP, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` most strongly associated pairs of each group, as :func:`top_pairs` gives
    them, for the word pairs of plain text.

    The texts are read three times, and only pairs that can rank are counted one by
    one (see :mod:`pairscore.operators.candidates`), so what is moved and saved grows
    with the vocabulary and not with the distinct pairs.
    """
    rows = candidates.with_slot(rows.select(*group, "w1", "w2", "match_count"))
    counts = storage.save_table(C.word_and_slot_counts(rows, group), "word_and_slot_counts")

    def counted(key: str, name: str) -> DataFrame:
        return counts.filter(F.col(key).isNotNull()).select(*group, key, F.col("count").alias(name))

    first, second, slots = counted("w1", "c1"), counted("w2", "c2"), counted("slot", "count")
    totals = storage.save_table(C.decade_totals(first, group, count="c1"), "group_totals")
    tried = saved_pair_counts(candidates.rows_in_full_slots(rows, slots, group, k), group)
    scored = S.with_llr(_attached(tried, (first, second, totals), group))
    limits = storage.save_table(candidates.limits(scored, first, second, group, k), "score_limits")
    possible = saved_pair_counts(candidates.possible_rows(rows, slots, first, second, limits, group), group)
    return ranked(S.with_llr(_attached(possible, (first, second, totals), group)), group, k)
