"""Quality filtering by weak supervision.

Each rule votes that a text is good or bad, or abstains. No rule is trusted outright: how often each
is right is estimated from how the rules agree over the whole corpus, by expectation-maximisation,
and a text is judged by the posterior probability that it is good. So one odd statistic does not
condemn a text that the other rules speak for.

Texts are read once, by built-in functions only. The fit needs nothing but the count of each pattern
of votes, of which there are at most three to the power of the number of rules.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidelex.functions.text import fields, is_blank
from tidelex.llm.frames import checkpoint_step, let, unpack_row, pack_row, text_or_empty

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# The belief before any data: as if a rule had voted so often, and been right in this share.
PRIOR_VOTES = 10
PRIOR_ACCURACY = 0.8
# Rules are not truly independent, so agreement alone must not make one look infallible.
MAX_ACCURACY = 0.99
MAX_ITERATIONS = 200

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be by at this from have not or
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de un une et du en que qui dans pour est pas sur par au
    el los las y del se por con no para al lo una es su
""".split()

_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_plain_words": r"""(?<!\S)["'(]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')]?[.,;:!?]?(?!\S)""",
    "n_shouts": r"\p{Lu}{2,}+",
    "n_mark_runs": r"[!?#*$%&=_~]{2,}+",
    "n_lone_marks": r"\s\p{Punct}++(?!\S)",
    "n_numbers": r"\d++",
    "n_sentences": r"[.!?](?<![.!?]{2})(?!\S)",
}


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the :func:`text_signals`. Where neither holds, the rule abstains."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """-1 for bad, 1 for good and 0 for no opinion."""
        return when(expr(self.bad_if), -1).when(expr(self.good_if), 1).otherwise(0)


RULES = (
    Rule(
        "plain_words", "n_plain_words < 0.55 * n_words", "n_plain_words > 0.7 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words + 1 < 0.03 * n_words",
        "n_stop_words > 0.08 * n_words",
    ),
    Rule(
        "sentences", "n_words > 150 * (n_sentences + 1)", "n_words < 40 * n_sentences"
    ),
    Rule("symbols", "n_symbols > 2 + 0.1 * n_words"),
    Rule("shouting", "n_shouts > 2 + 0.3 * n_words"),
    Rule("mark_runs", "n_mark_runs > 1 + 0.1 * n_words"),
    Rule("lone_marks", "n_lone_marks > 1 + 0.2 * n_words"),
    Rule("stutter", "n_stutters > 1 + 0.2 * n_words"),
    Rule("numbers", "n_numbers > 10 + 0.4 * n_words"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"),
    Rule("vocabulary", "n_distinct_words < 1.5 * sqrt(n_words)"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and how often each rule is right when it votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """The log-odds that a text with these votes is good."""
        weighted = (
            votes[rule] * _logit(right) for rule, right in enumerate(self.accuracies)
        )
        return sum(weighted, _logit(self.good_share))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, cut: float = 0.5
) -> DataFrame:
    """``doc_id``, the :func:`text_signals`, ``base_failed, votes, quality, kept`` for every row.

    ``base_failed`` marks texts of under 10 words, null and empty ones among them, and those with
    over a fifth of their words in repeated windows. Any other text is kept if its ``quality``, the
    probability that it is good, is at least ``cut``. Repeated rows each count in the fit. Texts are
    judged whole, other columns are ignored, and no rows give no rows.
    """
    scored = _score_documents(docs, struct("doc_id").alias("row"), rules, cut)
    return unpack_row(scored, *scored.columns[1:])


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, cut: float = 0.5
) -> DataFrame:
    """The rows that :func:`score_quality` keeps, unchanged.

    Rows with null or repeated ids are judged one by one, and all other columns are carried.
    """
    return unpack_row(_score_documents(docs, pack_row(), rules, cut).filter("kept"))


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Estimate the model from the number of texts with each pattern of votes, without labels."""

    def smoothed(hits: float, trials: float, prior: float) -> float:
        return min((hits + PRIOR_VOTES * prior) / (trials + PRIOR_VOTES), MAX_ACCURACY)

    model = LabelModel(0.5, (PRIOR_ACCURACY,) * n_rules)
    for _ in range(MAX_ITERATIONS):
        n_good, n_right, n_cast = 0.0, [0.0] * n_rules, [0] * n_rules
        for votes, n_texts in sorted(patterns.items()):
            good = 1 / (1 + math.exp(-model.log_odds(votes)))
            n_good += n_texts * good
            for rule, vote in enumerate(votes):
                if vote:
                    n_right[rule] += n_texts * (good if vote > 0 else 1 - good)
                    n_cast[rule] += n_texts
        # A rule that does no better than chance is ignored, not turned around.
        accuracies = (
            max(smoothed(*tally, PRIOR_ACCURACY), 0.5) for tally in zip(n_right, n_cast)
        )
        before = (model.good_share, *model.accuracies)
        model = LabelModel(
            smoothed(n_good, sum(patterns.values()), 0.5), tuple(accuracies)
        )
        if math.dist(before, (model.good_share, *model.accuracies)) < 1e-9:
            break
    return model


def text_signals(text: Column) -> Column:
    """A struct of the counts that rules look at. Words are runs between ASCII white space.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words inside any five-word window that the text has more than once.
    """

    def count_all(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_stutters": size(
                F.filter(words, lambda word, at: word == get(words, at + 1))
            ),
            **{
                name: regexp_count(text, lit(p))
                for name, p in _COUNTED_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    with_words = F.filter(split(text, "\n"), lambda line: ~is_blank(line))
    return let(
        fields(text),
        lambda words: let(with_words, lambda lines: count_all(words, lines)),
    )


def _score_documents(
    docs: DataFrame, row: Column, rules: Sequence[Rule], cut: float
) -> DataFrame:
    signals = checkpoint_step(
        docs.select(row, inline(array(text_signals(text_or_empty()))))
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    voted = signals.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | repetitive,
            "votes": array(*(rule.vote() for rule in rules)),
        }
    )
    patterns = voted.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): n_texts for votes, n_texts in patterns}, len(rules)
    )
    quality = 1 / (1 + exp(-model.log_odds(col("votes"))))
    kept = ~col("base_failed") & (col("quality") >= cut)
    return voted.withColumn("quality", quality).withColumn("kept", kept)


def _count_repeat_words(words: Column) -> Column:
    """Sorting puts equal windows side by side, so even a huge text takes only n log n steps.

    Numbers sort much faster than words, so only windows with equal hashes are sorted by their
    words.
    """

    def window_at(start: Column) -> Column:
        return concat_ws(" ", *(words[start + step] for step in range(WINDOW_WORDS)))

    def spelled_out(tag: Column) -> Column:
        start = tag.bitwiseAND(2**32 - 1).cast("int")
        return struct(window_at(start).alias("words"), start.alias("start"))

    def words_under(starts: Column) -> Column:
        # Each window adds its words up to where the next begins; `least` skips the last one's null.
        own = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(own, lit(0), lambda total, n_words: total + n_words)

    tags = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: shiftleft(xxhash64(window_at(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_to_duplicates(tags, lambda tag: shiftright(tag, 32))
    repeats = _filter_to_duplicates(
        transform(suspects, spelled_out), lambda window: window["words"]
    )
    n_words = let(sort_array(repeats["start"]), words_under)
    return when(size(words) > WINDOW_WORDS, n_words).otherwise(0)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. The key must lead an item's sort order."""

    def keep_twins(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return key(item).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), keep_twins)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
