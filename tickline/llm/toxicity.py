"""Toxicity by a weighted grammar of small transducers over clauses.

Words become symbols: an insult, a threat, a target (who is spoken to or
about), a negation or a verb of reporting. Three two-state transducers, for
targets, negations and reported speech, are composed into one. It reads a
clause's symbols and writes one pattern for each insult or threat, such as
"targeted insult" or "reported negated threat". The document's score weighs
the patterns of all its clauses; the weights and the insults' word stems are
learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.rows import keep_texts, map_texts
from tickline.llm.samples import Calibration, labelled_sample

EVENTS = ("insult", "threat")
#: Words of each symbol in English, German, French and Spanish.
SYMBOLS = {
    "threat": "murder strangle slaughter umbringen totschlagen verprügeln erschießen égorger massacrer étrangler matarte matarlos apuñalar estrangular",
    "target": "you your he she they him her them du dich dein ihr euch er sie tu toi vous ton il elle ils tú usted ustedes él ella ellos",
    "negation": "not no never isn't aren't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    "report": "said says wrote called claimed quoted sagte schrieb nannte behauptete dit écrit appelé prétend dijo escribió llamó afirmó",
}
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
SHORTEST_STEM, LONGEST_STEM = 4, 10

Transducer = dict[tuple[int, str], tuple[int, str]]


def marker(trigger: str, mark: str, events: list[str]) -> Transducer:
    """After ``trigger`` in a clause, write every event with ``mark`` before it."""
    table: Transducer = {(0, e): (0, e) for e in events} | {(1, e): (1, f"{mark} {e}") for e in events}
    return table | {(s, t): (int(s or t == trigger), t) for s in (0, 1) for t in ("target", "negation", "report")}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds the first one's output to the second; its states are pairs."""
    return {
        (a << 1 | b, symbol): (next_a << 1 | next_b, written)
        for (a, symbol), (next_a, passed) in first.items()
        for b in (0, 1)
        for next_b, written in [second[b, passed]]
    }


def clause_grammar() -> tuple[Transducer, list[str]]:
    """The composed transducer and every pattern that it can write."""
    targeted = marker("target", "targeted", list(EVENTS))
    events = [*EVENTS, *(f"targeted {e}" for e in EVENTS)]
    negated = compose(targeted, marker("negation", "negated", events))
    events += [f"negated {e}" for e in events]
    whole = compose(negated, marker("report", "reported", events))
    return whole, events + [f"reported {e}" for e in events]


GRAMMAR, PATTERNS = clause_grammar()


def learn_stems(sample: list[tuple[str, int]], support: int = 3, lift: float = 10.0) -> list[str]:
    """Word beginnings that stand in many different places of toxic texts and hardly in others.

    A place is the words before and after, so copies of one text count once.
    """
    places: dict[int, dict[str, set]] = {0: {}, 1: {}}
    texts = Counter(y for _, y in sample)
    if not texts[0] or not texts[1]:
        return []
    for label in (1, 0):
        own = places[label]
        for text, y in sample:
            if y != label:
                continue
            words = WORD.findall(text.lower())
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                place = hash((before, after))  # one number for all stems of the word
                for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                    stem = word[:n]
                    if label or stem in places[1]:
                        own.setdefault(stem, set()).add(place)
        if label:
            places[1] = {s: p for s, p in own.items() if len(p) >= support}
    share = texts[1] / max(1, len(sample))
    certain = np.log(len(places[1]) + 1) + 3  # so that hardly any of all the stems passes by chance
    strong = {}
    for stem, own in places[1].items():
        toxic, clean = len(own), len(places[0].get(stem, ()))
        evidence = toxic * np.log(toxic / ((toxic + clean) * share))
        if clean:
            evidence += clean * np.log(clean / ((toxic + clean) * (1 - share)))
        if evidence >= certain and toxic * (1 - share) >= lift * clean * share:
            strong[stem] = toxic
    shortest = [s for s in strong if not any(s[:n] in strong for n in range(SHORTEST_STEM, len(s)))]
    stems = []
    for stem in sorted(shortest):
        # The longest form that nearly all of its words share is the least likely to catch others.
        while longer := [s for s in strong if s.startswith(stem) and len(s) == len(stem) + 1 and strong[s] >= 0.9 * strong[stem]]:
            stem = longer[0]
        stems.append(stem)
    return stems


class PatternCounter:
    """Counts the grammar's patterns in a text."""

    def __init__(self, stems: list[str]):
        self.symbols = {w: s for s, words in SYMBOLS.items() for w in words.split()}
        self.finder = ahocorasick.Automaton()
        for word, kind in [*((s, "insult") for s in stems), *((w, "threat") for w in SYMBOLS["threat"].split())]:
            self.finder.add_word(word, (kind, len(word)))
        self.finder.make_automaton()
        self.stems = tuple(stems)

    def symbol(self, word: str) -> str | None:
        return "insult" if self.stems and word.startswith(self.stems) else self.symbols.get(word)

    def __call__(self, text: str) -> list[float]:
        lower = text.lower()
        counts = dict.fromkeys(PATTERNS, 0)
        if len(self.finder):
            read_to = 0
            for end, (_, length) in self.finder.iter(lower):
                start = end - length + 1
                if start < read_to or start and lower[start - 1].isalpha():
                    continue
                begin = max(lower.rfind(mark, read_to, start) for mark in ".!?;:\n") + 1
                clause = CLAUSE.match(lower, max(begin, read_to))
                read_to = clause.end()
                state = 0
                for word in WORD.findall(clause[0]):
                    symbol = self.symbol(word)
                    if symbol:
                        state, written = GRAMMAR[state, symbol]
                        if written in counts:
                            counts[written] += 1
        plain = [np.log2(1 + c) for c in counts.values()]
        return [np.log2(1 + sum(counts.values())), *plain]


#: Weights before anything is learned: events count, less so if negated or reported.
PRIOR = np.array([2.0, *(0.4 * ("targeted" in p) + 0.6 * ("threat" in p) - 0.5 * ("negated" in p) - 0.4 * ("reported" in p) for p in PATTERNS)])


def learn_toxicity(training_docs: DataFrame, labels: DataFrame, per_class: int = 1500, label: str = "toxic", key: str = "doc_id", text: str = "text") -> Callable[[], Callable[[list[str]], list[float]]]:
    """A function that makes, in a task, the one from texts to their probabilities of being toxic.

    Stems and weights are learned from at most ``per_class`` labelled texts of
    each class. Without labels only the fixed threat words count.
    """
    sample, _ = labelled_sample(training_docs, labels, label, per_class, key, text)
    stems = learn_stems(sample)
    counter = PatternCounter(stems)
    features = np.array([counter(t) for t, _ in sample]).reshape(-1, len(PRIOR))
    weigh = Calibration(features, np.array([y for _, y in sample]), PRIOR, strength=0.02)

    def build():
        count = PatternCounter(stems)
        return lambda texts: weigh(np.array([count(t) for t in texts])).tolist()

    return build


def score_toxicity(docs: DataFrame, training_docs: DataFrame, labels: DataFrame, per_class: int = 1500, label: str = "toxic", key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Each row's key, ``score`` (probability of being toxic) and ``predicted`` (1 from ``threshold`` on).

    The model is learned from ``training_docs``; nothing but the text enters a
    score. Null and empty texts hold no pattern and get the lowest score.
    Repeated rows stay.
    """
    learned = learn_toxicity(training_docs, labels, per_class, label, key, text)

    def build():
        score = learned()
        return lambda texts: [(s, int(s >= threshold)) for s in score(texts)]

    return map_texts(docs, text, build, "score double, predicted int", (key,))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, each judged by its own text, with the same columns."""
    learned = learn_toxicity(docs, labels, key=key, text=text)

    def build():
        score = learned()
        return lambda texts: [s < threshold for s in score(texts)]

    return keep_texts(docs, text, build)
