"""Personal data and credentials in documents, found by labelers that vote.

Addresses, IP addresses, card and phone numbers have exact forms. Credentials
do not: any word of letters and digits may be one. Three labelers vote on each
such word: known forms, a gazetteer of issuers' prefixes, and the words before
it. Expectation-maximisation over the counts of votes estimates how reliable
each labeler is, without any labelled text. The resulting probabilities train
a final classifier of spans, which also knows their length and make-up.

Everything that touches text is a DataFrame expression; the driver sees only
counts of vote patterns, whose number is fixed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

#: Forms of each kind. Possessive loops keep matching linear and free of recursion on very long texts.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of a kind has.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Words that may be credentials: 12 characters or more, with letters and digits.
CREDENTIAL = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+(?![@.][A-Za-z0-9])"
#: Prefixes by which issuers mark their keys.
ISSUERS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "pk_live_", "sk_live_", "xoxb-", "xoxp-")
#: Names of credentials, when they stand right before a word.
NAMED = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|credential)s?[\x20]*[=:][\x20]*[\"']?$"
LABELERS = ("form", "issuer", "context")
#: Characters in the blocks from which a text's pieces are cut.
BLOCK = 1024


def _named_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes, from 0, of the values before each one, and of all of them last.

    Values add up within slices, and slices among themselves; with as many
    slices as values in one, long arrays stay cheap. There must be a value.
    """
    zero = F.array(F.lit(0).cast("long"))

    def go_on(sums: Column, value: Column) -> Column:
        return F.concat(sums, F.array(add(F.element_at(sums, -1), value)))

    def sums(values: Column) -> Column:
        many = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), many)
        return F.transform(starts, lambda at: F.aggregate(F.slice(values, at, many), zero, go_on))

    def together(slices: Column) -> Column:
        before = F.aggregate(slices, zero, lambda all_, own: go_on(all_, F.element_at(own, -1)))
        return _named_once(
            before,
            lambda before: F.concat(
                F.flatten(
                    F.transform(slices, lambda own, i: F.transform(F.slice(own, F.lit(1), F.size(own) - 1), lambda x: add(before[i], x)))
                ),
                F.array(F.element_at(before, -1)),
            ),
        )

    return _named_once(values, lambda values: _named_once(sums(values), together))


def _matches(text: Column, form: str) -> Column:
    """Leftmost matches as an array of (first, end, hit, before): places in characters, and up to 24 characters before."""
    parts = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).cast("long"))

        def match(part: Column, i: Column, starts: Column) -> Column:
            first = starts[i] + F.length(part["gap"])
            earlier = F.when(i > 0, parts[F.greatest(i - 1, F.lit(0))]["hit"]).otherwise("")
            return F.struct(
                first.alias("first"),
                (first + F.length(part["hit"])).alias("end"),
                part["hit"].alias("hit"),
                F.right(F.concat(earlier, part["gap"]), F.lit(24)).alias("before"),
            )

        placed = _named_once(_running(lengths, lambda a, b: a + b), lambda starts: F.transform(parts, lambda p, i: match(p, i, starts)))
        return F.filter(placed, lambda m: m["hit"].isNotNull())

    return _named_once(parts, place)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


#: What a match's text must also satisfy.
CHECKS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda hit: F.length(_digits(hit)).between(16, 19) & _luhn(_digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(8, 15),
}


def _valid(matches: Column, kind: str) -> Column:
    return F.filter(matches, lambda m: CHECKS[kind](m["hit"]))


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["first"].alias("first"), s["end"].alias("end")))


def find_exact(docs: DataFrame, *kept: Column) -> DataFrame:
    """The columns ``kept``, and the valid matches of each exact kind and of possible credentials as arrays."""
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast("array<struct<first:long,end:long,hit:string,before:string>>")
    columns = []
    for kind, form in FORMS.items():
        possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9](?:[\x20-]?[0-9]){15}")
        if kind == "ip":
            possible = text.rlike(r"[0-9]\.[0-9]")
        columns.append(F.when(possible, _valid(_matches(text, form), kind)).otherwise(nothing).alias(kind))
    return docs.select(*kept, *columns, F.when(text.rlike(CREDENTIAL), _matches(text, CREDENTIAL)).otherwise(nothing).alias("words"))


def _votes(word: Column) -> dict[str, Column]:
    hit = word["hit"]
    issuer = F.lit(False)
    for prefix in ISSUERS:
        issuer = issuer | hit.startswith(prefix)
    return {
        "form": hit.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{20}|[A-Za-z0-9_-]{32,})$"),
        "issuer": issuer,
        "context": word["before"].rlike(NAMED),
    }


def _make_up(word: Column) -> dict[str, Column]:
    """What the final classifier also sees of a span."""
    hit = word["hit"]
    return {
        "long": F.length(hit) >= 18,
        "digits": F.length(_digits(hit)) * 5 >= F.length(hit),
        "one_case": (F.lower(hit) == hit) | (F.upper(hit) == hit),
    }


def vote_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of a true span for each vote pattern, by expectation-maximisation.

    Each labeler has a rate of votes on true and on other spans; both start
    from the belief that a vote is better evidence than none.
    """
    rates, share = np.array([[0.05] * votes.shape[1], [0.7] * votes.shape[1]]), 0.5
    for _ in range(rounds):
        likely = [np.where(votes, r, 1 - r).prod(axis=1) for r in rates]
        true = share * likely[1] / (share * likely[1] + (1 - share) * likely[0])
        for k, weights in enumerate((counts * (1 - true), counts * true)):
            rates[k] = ((weights[:, None] * votes).sum(axis=0) + (0.5, 3.5)[k]) / (weights.sum() + (10, 5)[k])
        share = ((counts * true).sum() + 1) / (counts.sum() + 2)
    return true


def span_classifier(features: np.ndarray, counts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weights of a regularised logistic regression on counted patterns; the last is the constant."""
    x, weights = np.column_stack([features, np.ones(len(features))]).astype(float), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (targets - p)) - weights
        weights = weights + np.linalg.solve((x * (counts * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.eye(len(weights)), slope)
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data and credentials in every whole text.

    ``docs``: doc_id, text (null: empty); other columns are ignored, and
    repeated rows give repeated results. Places are code points, ends exclusive.

    Returns doc_id and ``found``, an array of (kind, first, end) by kind (email,
    ip, card, phone, then credential) and place.
    """
    return _find(docs, F.col("doc_id"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and credentials in ``text`` replaced by their kinds.

    Every row is masked by what its own text holds, so missing and repeated ids
    do no harm. Null texts stay null; other columns keep their values.
    """
    found = _find(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    text = masked(F.col("document")["text"], F.col("found")).alias("text")
    return found.select(*(text if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def _find(docs: DataFrame, kept: Column) -> DataFrame:
    """The column ``kept`` and ``found``, see ``find_personal_data``."""
    exact = stored(find_exact(docs, kept))
    word = F.col("word")
    seen = _votes(word) | _make_up(word)
    patterns = exact.select(F.explode("words").alias("word")).select(*(c.alias(n) for n, c in seen.items()))
    rows = patterns.groupBy(*seen).count().collect()  # one row for each pattern of six answers
    if rows:
        answers, counts = np.array([r[:-1] for r in rows], dtype=bool), np.array([r[-1] for r in rows], dtype=float)
        weights = span_classifier(answers, counts, vote_model(answers[:, : len(LABELERS)], counts))

        def is_credential(word: Column) -> Column:
            chance = F.lit(float(weights[-1]))
            for weight, answer in zip(weights, (_votes(word) | _make_up(word)).values()):
                chance = chance + F.when(answer, float(weight)).otherwise(0.0)
            return chance > 0

        credentials = F.filter("words", is_credential)
    else:
        credentials = F.col("words")
    named = [*(_named(F.col(kind), kind) for kind in FORMS), _named(credentials, "credential")]
    return exact.select(exact.columns[0], F.concat(*named).alias("found"))


def spans_as_text(spans: Column) -> Column:
    """kind:first:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(blocks: Column, spans: Column, reached: Column) -> Column:
        def between(first: Column, end: Column) -> Column:
            at = F.floor(first / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, at + 1, F.floor(end / BLOCK).cast("int") - at + 1), "")
            return F.substring(near, (first % BLOCK + 1).cast("int"), (end - first).cast("int"))

        def piece(span: Column, i: Column) -> Column:
            apart = span["first"] >= reached[i]
            return F.when(apart, F.concat(between(reached[i], span["first"]), F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

        rest = between(F.element_at(reached, -1), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    def with_ends(spans: Column) -> Column:
        reached = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return _named_once(reached, lambda reached: _named_once(blocks, lambda blocks: replace(blocks, spans, reached)))

    return F.when(F.size(spans) > 0, _named_once(ordered, with_ends)).otherwise(text)
