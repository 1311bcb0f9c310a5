"""Toxicity by a weighted finite-state pattern grammar.

A lexicon maps words to symbols (insult, threat, target, negation, reporting
verb). Small transducers for reported speech, negation and aim read a clause's
symbols one after the other; composed, they are one machine that turns a
clause into weighted events, so that "you are an idiot" weighs more than "he
said idiot" or "not an idiot". A document is scored by its matched clauses.
Insults that the built-in word lists lack, and the weight of everything, are
learned from labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches, stage

#: Symbols and the words that stand for them, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile "
              "dummkopf trottel abschaum connard crétin imbécile estúpido basura",
    "threat": "kill murder shoot stab strangle hurt beat destroy burn smash töten töte umbringen schlagen erschießen "
              "tuer tuerai frapper brûler matar mataré golpear quemar",
    "target": "you your they them he she him her du ihr sie dich tu te vous toi usted ustedes él ella",
    "negation": "not no never cannot nicht kein keine nie pas jamais nunca ningún",
    "report": "said says wrote called claims quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}

#: What each transducer does in a state on a symbol: the next state and the symbol it passes on.
#: Other symbols pass unchanged and leave the state as it is.
REPORTED_SPEECH = {
    ("direct", "report"): ("reported", "word"),
    ("reported", "insult"): ("reported", "reported insult"),
    ("reported", "threat"): ("reported", "reported threat"),
}
#: A negation reaches over three words: "not a complete idiot".
NEGATION = {
    **{(state, "negation"): ("negated 3", "word") for state in ("plain", "negated 1", "negated 2", "negated 3")},
    ("negated 3", "word"): ("negated 2", "word"),
    ("negated 2", "word"): ("negated 1", "word"),
    ("negated 1", "word"): ("plain", "word"),
    **{(f"negated {left}", kind): ("plain", f"denied {kind}") for left in (1, 2, 3) for kind in ("insult", "threat")},
}
AIM = {
    ("open", "target"): ("aimed", "word"),
    ("aimed", "insult"): ("aimed", "aimed insult"),
    ("aimed", "threat"): ("aimed", "aimed threat"),
    ("open", "threat"): ("threatening", "threat"),
    ("threatening", "target"): ("aimed", "aimed threat"),
}
LAYERS = ((REPORTED_SPEECH, "direct"), (NEGATION, "plain"), (AIM, "open"))

#: Weight of each event; anything else weighs nothing.
WEIGHTS = {
    "insult": 1.0, "aimed insult": 1.5, "reported insult": 0.5, "denied insult": 0.3,
    "threat": 0.2, "aimed threat": 1.0, "reported threat": 0.1, "denied threat": 0.0,
}

#: A colon does not end a clause: what follows may be reported speech.
CLAUSE_END = re.compile(r"[.!?;\n]+")
#: A contraction such as "aren't" is one word.
TOKEN = re.compile(r"[^\W\d_]+n['’]t\b|[^\W\d_]+")
#: Word beginnings of these lengths are learned beside whole words, to catch inflected forms.
STEMS = (7, 6, 5, 4, 3)


def compose(layers=LAYERS) -> tuple[dict, tuple]:
    """One machine for all layers, each reading what the one before passes on.

    Returns {(state, symbol): (next state, event)} for every reachable state,
    and the start state.
    """
    start = tuple(state for _, state in layers)
    machine, todo = {}, [start]
    while todo:
        states = todo.pop()
        if (states, "word") in machine:
            continue
        for symbol in (*WORDS, "word"):
            event, following = symbol, []
            for (rules, _), state in zip(layers, states, strict=True):
                state, event = rules.get((state, event), (state, event))
                following.append(state)
            machine[states, symbol] = tuple(following), event
            todo.append(tuple(following))
    return machine, start


@dataclass
class Grammar:
    """Lexicon {word or ``stem*``: (symbol, weight)} and the weights of a document's measures."""

    lexicon: dict[str, tuple[str, float]] = field(default_factory=lambda: {
        w: (symbol, 1.0) for symbol, words in WORDS.items() for w in words.split()})
    coefficients: tuple[float, ...] = (-2.0, 3.0, 1.0, 0.0)

    def __post_init__(self):
        self.machine, self.start = compose()
        self.heads = {w.rstrip("*")[:min(STEMS)] for w, (symbol, _) in self.lexicon.items() if symbol in ("insult", "threat")}

    def symbol(self, word: str) -> tuple[str, float]:
        if word.endswith(("n't", "n’t")):
            return "negation", 1.0
        for form in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)):
            if form in self.lexicon:
                return self.lexicon[form]
        return "word", 0.0

    def matches(self, words: list[str]) -> bool:
        heads, short = self.heads, min(STEMS)
        return any(w[:short] in heads and self.symbol(w)[0] in ("insult", "threat") for w in words)

    def measures(self, text: str | None) -> tuple[float, float, float]:
        """The heaviest clause, the weight of all clauses, and what is only denied or reported, the last two on a log scale."""
        text = (text or "").lower()
        if not self.matches(TOKEN.findall(text)):
            return 0.0, 0.0, 0.0
        best = total = softened = 0.0
        for clause in CLAUSE_END.split(text):
            words = TOKEN.findall(clause)
            if self.matches(words):
                weight, soft = self.clause(words)
                best, total, softened = max(best, weight), total + weight, softened + soft
        return min(best, 3.0), float(np.log1p(total)), float(np.log1p(softened))

    def clause(self, words: list[str]) -> tuple[float, float]:
        """Weight of a clause's events, and the strength of insults that it denies or reports."""
        state, weight, softened = self.start, 0.0, 0.0
        for word in words:
            symbol, strength = self.symbol(word)
            state, event = self.machine[state, symbol]
            weight += WEIGHTS.get(event, 0.0) * strength
            softened += strength * (event in ("reported insult", "denied insult"))
        return weight, softened

    def score(self, text: str | None) -> float:
        bias, *slopes = self.coefficients
        return float(1 / (1 + np.exp(-(bias + np.dot(slopes, self.measures(text))))))


def learned_terms(examples: DataFrame, max_terms: int) -> dict[str, tuple[str, float]]:
    """Words and word beginnings that toxic texts use far more than others.

    A term is taken if texts with it are mostly toxic and chance would hardly
    put it there, given how many terms are tried. Texts that are copies of each
    other, also with small changes, count once: their least pair of neighbouring
    words is nearly always the same. Terms that mostly stand before somebody
    they are aimed at are threats, all others insults.
    """
    def beginnings(words: Column, length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > length), lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))

    def terms(words: Column) -> Column:
        return F.array_distinct(F.concat(words, *[beginnings(words, length) for length in STEMS]))

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.arrays_zip(F.col("words"), F.slice("words", 2, 1 << 30))
    aimed = F.filter("words", lambda w, i: F.get("words", i + 1).isin(*WORDS["target"].split()))
    marked = examples.select("toxic", words.alias("words")).select(
        "toxic", F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair))).alias("like"), F.array_distinct("words").alias("words"),
        F.array_distinct(aimed).alias("aimed"))
    found = marked.select("toxic", "like", F.explode(F.concat(
        F.transform(terms(F.col("words")), lambda t: F.struct(t.alias("term"), F.lit(False).alias("aimed"))),
        F.transform(terms(F.col("aimed")), lambda t: F.struct(t.alias("term"), F.lit(True).alias("aimed"))))).alias("t"))
    texts = found.groupBy("t.term", "like").agg(F.max("toxic").alias("toxic"), F.bool_or(~F.col("t.aimed")).alias("present"),
                                                F.bool_or(F.col("t.aimed") & (F.col("toxic") == 1)).alias("aimed"))
    counts = texts.groupBy("term").agg(F.count_if("present").alias("n"), F.count_if(F.col("present") & (F.col("toxic") == 1)).alias("k"),
                                       F.count_if("aimed").alias("a"))
    counts = stage(counts.filter("k > 2"), "toxicity-terms")
    total = marked.agg(F.count_distinct("like"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("like")))).first()
    if not total[0] or not total[1] or total[1] == total[0]:
        return {}
    base = F.lit(total[1] / total[0])
    share = F.least(F.col("k") / F.col("n"), F.lit(1.0))
    evidence = (F.col("k") * F.log(share / base)
                + F.when(share < 1, (F.col("n") - F.col("k")) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    by_chance = float(np.log(1 + counts.count()))
    found = (counts.filter(share > 0.7).withColumn("evidence", evidence).filter(F.col("evidence") > by_chance)
             .orderBy(F.desc("evidence"), "term").limit(max_terms).collect())
    # a beginning that one word accounts for says nothing about other words
    main: dict[str, int] = {}
    for r in found:
        word = r.term.rstrip("*")
        for length in STEMS:
            if length < len(word):
                main[word[:length] + "*"] = max(r.k, main.get(word[:length] + "*", 0))
    return {r.term: ("threat" if 2 * r.a > r.k else "insult", float((r.k + 0.5) / (r.n + 1)))
            for r in found if 2 * main.get(r.term, 0) <= r.k}


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton's method, the intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return tuple(float(v) for v in w)


def learn_grammar(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 5_000) -> Grammar:
    """Grammar learned from texts (id, text) and their labels (id, toxic), toxic being 0 or 1.

    At most ``max_examples`` labels are used, chosen by the hash of their id;
    rows without a label or an id are left out. Without both kinds of label
    the built-in grammar is returned.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.filter("toxic is not null and id is not null").select("id", "toxic").distinct()
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_examples))
    texts = stage(docs.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-examples")
    grammar = Grammar()
    grammar = Grammar(grammar.lexicon | learned_terms(texts, max_terms))

    def run(batches):
        for batch in batches:
            rows = [(*grammar.measures(text.as_py()), float(toxic.as_py())) for text, toxic in zip(
                batch.column("text"), batch.column("toxic"), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    table = np.array([r.row for r in texts.mapInArrow(run, "row array<double>").collect()], float).reshape(-1, 4)
    if len(set(table[:, -1])) == 2:
        grammar = Grammar(grammar.lexicon, fit(table[:, :-1], table[:, -1]))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    Null and empty texts match no clause and get the score of a harmless text.
    Whole texts are read, however long. All other columns pass through
    unchanged, repeated rows included, except that an earlier ``toxicity`` is
    replaced. An empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("toxicity")
    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema

    def run(batches):
        for batch in batches:
            scores = [grammar.score(t.as_py()) for t in batch.column(text_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)
