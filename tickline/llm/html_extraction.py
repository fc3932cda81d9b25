"""Main text of web pages by a recurrent labeller over their text blocks.

A page becomes the sequence of its text blocks, each with the path of tags
above it. A small bidirectional LSTM in numpy reads a vector of the hashed
path and words for every block, from both ends of the page, and labels each
block as main text or not. It is trained on pages whose own markup tells
(``article`` or ``main`` against menus, footers, adverts and the like); paths
are blanked at random meanwhile, so that words and neighbours count too.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.rows import map_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Tags that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that close an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset("article main".split())
#: Words in tags, classes, ids and roles of page parts that aren't main text.
BOILERPLATE = re.compile(
    r"^(?:head|nav|header|footer|aside|form|button|menu|navbar|sidebar|breadcrumbs?|ads?|advert\w*|banner|sponsor\w*|promo\w*"
    r"|notices?|cookies?|consent|comments?|replies|disqus|share|social|related|newsletter|popup|modal)$"
)
PATH_SIZE, WORD_SIZE, HIDDEN = 48, 24, 12
BLOCKS_AT_ONCE = 64

Block = tuple[tuple[str, ...], str]


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order: the names (tags, classes, ids) above each and its text, white space joined."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks: list[Block] = []
    text: list[str] = []

    def end_block() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            blocks.append((tuple(name for _, names in stack for name in names), " ".join(words)))

    for part in MARKUP.finditer(page):
        if part["text"]:
            text.append(part["text"])
            continue
        tag = (part["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                text.append("\n")
            continue
        if not tag:
            continue
        end_block()
        if part["close"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in VOID and not part["attributes"].endswith("/"):
            if tag in SIBLINGS and stack and stack[-1][0] == tag:
                stack.pop()
            names = " ".join("".join(found) for found in NAMES.findall(part["attributes"])).lower()
            stack.append((tag, (tag, *re.findall(r"[a-z0-9]+", names))))
    end_block()
    return blocks


def marked_main(path: tuple[str, ...]) -> bool:
    """Whether the markup itself says that a block is main text."""
    return not MAIN.isdisjoint(path) and not any(map(BOILERPLATE.match, path))


def vectors(blocks: list[Block]) -> np.ndarray:
    """Hashed names of the path, hashed words as shares, and the length of each block."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 1))
    known: dict[tuple[str, ...], list[int]] = {}
    for row, (path, text) in zip(out, blocks):
        if path not in known:
            known[path] = [zlib.crc32(name.encode()) % PATH_SIZE for name in path]
        row[known[path]] = 1
        words = text.lower().split()
        places = [zlib.crc32(word.encode()) % WORD_SIZE for word in words]
        row[PATH_SIZE:-1] = np.bincount(places, minlength=WORD_SIZE) / len(words)
        row[-1] = np.log1p(len(words)) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        inputs = PATH_SIZE + WORD_SIZE + 1
        self.weights = {}
        for way in "fb":
            self.weights[f"x{way}"] = draw.normal(0, 0.2, (inputs, 4 * HIDDEN))
            self.weights[f"h{way}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[f"c{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"] = draw.normal(0, 0.2, 2 * HIDDEN)
        self.weights["bias"] = np.zeros(1)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        wh = self.weights[f"h{way}"]
        given = x @ self.weights[f"x{way}"] + self.weights[f"c{way}"]
        h = c = np.zeros((len(x), HIDDEN))
        out = np.zeros((*x.shape[:2], HIDDEN))
        for t in range(x.shape[1]) if way == "f" else range(x.shape[1] - 1, -1, -1):
            gates = given[:, t] + h @ wh
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before_h, before_c = h, c
            c = (f * c + i * g) * mask[:, t, None]
            tanh_c = np.tanh(c)
            h = out[:, t] = o * tanh_c
            if steps is not None:
                steps.append((t, i, f, o, g, before_h, before_c, tanh_c))
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of being main text for padded sequences; ``mask`` is 1 where a block is."""
        hidden = np.concatenate([self._read(x, mask, way, None) for way in "fb"], axis=2)
        return _sigmoid(hidden @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        steps = {"f": [], "b": []}
        hidden = np.concatenate([self._read(x, mask, way, steps[way]) for way in "fb"], axis=2)
        off = (_sigmoid(hidden @ self.weights["out"] + self.weights["bias"]) - y) * mask / mask.sum()
        slopes = {"out": np.einsum("bt,bth->h", off, hidden), "bias": np.array([off.sum()])}
        for n, way in enumerate("fb"):
            wh, d_given = self.weights[f"h{way}"], np.zeros((*x.shape[:2], 4 * HIDDEN))
            d_wh, d_h, d_c = np.zeros_like(wh), 0.0, 0.0
            for t, i, f, o, g, before_h, before_c, tanh_c in reversed(steps[way]):
                d_h = d_h + off[:, t, None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
                d_c = (d_c + d_h * o * (1 - tanh_c**2)) * mask[:, t, None]
                d_gates = np.concatenate((d_c * g * i * (1 - i), d_c * before_c * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)), axis=1)
                d_given[:, t] = d_gates
                d_wh += before_h.T @ d_gates
                d_h, d_c = d_gates @ wh.T, d_c * f
            slopes |= {f"x{way}": np.einsum("bti,btg->ig", x, d_given), f"h{way}": d_wh, f"c{way}": d_given.sum((0, 1))}
        return slopes

    def train(self, pages: list[list[Block]], rounds: int = 16, seed: int = 7) -> BlockLabeller:
        """Fit to the pages' own markup by Adam; long pages are read in parts."""
        draw = np.random.default_rng(seed)
        parts = [page[i : i + BLOCKS_AT_ONCE] for page in pages for i in range(0, len(page), BLOCKS_AT_ONCE)]
        data = [(vectors(p), np.array([marked_main(path) for path, _ in p], float)) for p in parts if p]
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        count = 0
        for _ in range(rounds):
            order = draw.permutation(len(data))
            for start in range(0, len(order), 32):
                x, mask, y = padded([data[k] for k in order[start : start + 32]])
                x[..., :PATH_SIZE] *= draw.random(mask.shape)[..., None] > 0.05
                count += 1
                for name, slope in self.gradients(x, mask, y).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope**2 - second[name])
                    step = first[name] / (1 - 0.9**count) / (np.sqrt(second[name] / (1 - 0.99**count)) + 1e-8)
                    self.weights[name] -= 0.02 * step
        return self

    def main_texts(self, pages: list[str]) -> list[str]:
        """The blocks labelled as main text, one to a line, for each page."""
        blocks = [blocks_of(page) for page in pages]
        texts = [""] * len(pages)
        order = sorted((len(b), k) for k, b in enumerate(blocks) if b)
        for group in grouped(order):
            x, mask, _ = padded([(vectors(blocks[k]), np.zeros(n)) for n, k in group])
            for (n, k), scores in zip(group, self.scores(x, mask)):
                texts[k] = "\n".join(text for (_, text), s in zip(blocks[k], scores[:n]) if s >= 0.5)
        return texts


def grouped(order: list[tuple[int, int]], most: int = 1 << 14) -> Iterator[list[tuple[int, int]]]:
    """Sequences of similar length together, at most ``most`` padded blocks unless one is longer."""
    group: list[tuple[int, int]] = []
    for n, k in order:
        if group and n * (len(group) + 1) > most:
            yield group
            group = []
        group.append((n, k))
    if group:
        yield group


def padded(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    longest = max(len(y) for _, y in rows)
    x = np.zeros((len(rows), longest, PATH_SIZE + WORD_SIZE + 1))
    mask, y = np.zeros((2, len(rows), longest))
    for k, (vector, label) in enumerate(rows):
        x[k, : len(label)], mask[k, : len(label)], y[k, : len(label)] = vector, 1, label
    return x, mask, y


def train_on(pages: DataFrame, page: str = "html", sample: int = 256, longest: int = 50_000) -> BlockLabeller:
    """A labeller trained on at most ``sample`` pages of at most ``longest`` characters whose markup names the main text."""
    usable = pages.select(F.col(page).alias("_page")).filter((F.length("_page") <= longest) & F.col("_page").rlike("(?i)<(article|main)[ >]"))
    mixed = F.xxhash64("_page").alias("_mixed")
    chosen = usable.select(mixed).orderBy("_mixed").limit(sample).distinct()  # hashes alone, so that few pages reach the driver
    fetched = usable.withColumn("_mixed", mixed).join(F.broadcast(chosen), "_mixed").groupBy("_mixed").agg(F.first("_page").alias("_page"))
    return BlockLabeller().train([blocks_of(row["_page"]) for row in sorted(fetched.collect())])


def extract_main_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), page: str = "html", labeller: BlockLabeller | None = None) -> DataFrame:
    """The ``keys`` of every page, its main ``text`` and ``n_chars``.

    Blocks keep their page order and are joined by line breaks. Character
    references are decoded, white space inside a block becomes one space.
    Null and empty pages, and pages without main text, give an empty text;
    repeated rows stay. Without a labeller one is trained on the pages.
    """
    labeller = labeller or train_on(pages, page)

    def build():
        return lambda texts: [(t, len(t)) for t in labeller.main_texts(texts)]

    return map_texts(pages, page, build, "text string, n_chars long", keys)
