"""Main text of web pages: a recurrent network labels every block with the whole page in view."""

from __future__ import annotations

import random
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text_arrays import Words

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without a closing tag, and those whose content is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object select option textarea button title".split())
#: Elements that can stand in a head. Any other one, or text, ends a head without a closing tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
TAG_SLOTS, WORD_SLOTS, MEASURES = 96, 32, 6
STATE = 24


class Blocks(HTMLParser):
    """Collects the leaf blocks of a page: text, the path of tags and attributes above it, and its link text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, str]] = []
        self.found: list[tuple[str, str, int]] = []
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, " ".join(marks for _, marks in self.path), self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "body" or tag not in IN_HEAD and self.path and self.path[-1][0] == "head":
            self.leave("head")
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and tag in [t for t, _ in self.path[-3:]]:
            self.leave(tag)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label"))
        self.path.append((tag, f"<{tag}> {names}" if names else f"<{tag}>"))

    def leave(self, tag: str) -> None:
        for i in range(len(self.path) - 1, -1, -1):
            if self.path[i][0] == tag:
                del self.path[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if data.strip() and self.path and self.path[-1][0] == "head":
            self.leave("head")
        if not any(t in HIDDEN for t, _ in self.path):
            self.text.append(data)
            self.linked += len(data) * any(t == "a" for t, _ in self.path[-4:])


def blocks(html: str | None) -> list[tuple[str, str, int]]:
    """(text, path, linked characters) of every block in page order; markup may be broken."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def inputs(found: list[tuple[str, str, int]]) -> np.ndarray:
    """A row for each block: counts of hashed path marks and hashed words, and a few measures."""
    out = np.zeros((len(found), TAG_SLOTS + WORD_SLOTS + MEASURES), np.float32)
    for at, texts, slots in ((0, [b[1] for b in found], TAG_SLOTS), (TAG_SLOTS, [b[0] for b in found], WORD_SLOTS)):
        words = Words(texts)
        np.add.at(out, (words.text_of_word(), at + (words.hashes() % np.uint64(slots)).astype(np.int64)), 1)
    out[:, :TAG_SLOTS] = np.minimum(out[:, :TAG_SLOTS], 2)
    out[:, TAG_SLOTS:] /= np.maximum(out[:, TAG_SLOTS:].sum(1, keepdims=True), 1)
    for i, (text, _, linked) in enumerate(found):
        out[i, -MEASURES:] = min(len(text), 1000) / 500, linked / len(text), text[-1] in ".!?", text.count(",") / len(text) * 20, i / len(found), "©" in text
    return out


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks with a logistic output for each."""

    def __init__(self, size: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[way + "x"] = rng.normal(0, size**-0.5, (size, 4 * STATE)).astype(np.float32)
            self.weights[way + "h"] = rng.normal(0, STATE**-0.5, (STATE, 4 * STATE)).astype(np.float32)
            self.weights[way + "c"] = np.repeat(np.float32([0, 1, 0, 0]), STATE)
        self.weights["o"] = rng.normal(0, 0.1, 2 * STATE + 1).astype(np.float32)

    def run(self, way: str, x: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction for pages (time, page, input); ``live`` marks blocks that exist."""
        time, pages, _ = x.shape
        h, c = np.zeros((2, pages, STATE), np.float32)
        states, kept = np.zeros((time, pages, STATE), np.float32), [None] * time
        given = x @ self.weights[way + "x"] + self.weights[way + "c"]
        for t in range(time) if way == "f" else range(time - 1, -1, -1):
            gates = given[t] + h @ self.weights[way + "h"]
            i, f, o = (1 / (1 + np.exp(-np.clip(gates[:, k * STATE : (k + 1) * STATE], -30, 30))) for k in range(3))
            g, on = np.tanh(gates[:, 3 * STATE :]), live[t][:, None]
            new = f * c + i * g
            kept[t] = (h, c, i, f, o, g, new)
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            states[t] = h
        return states, kept

    def chances(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        """For each block the chance that it is main text."""
        both = np.concatenate([self.run("f", x, live)[0], self.run("b", x, live)[0]], 2)
        return 1 / (1 + np.exp(-(both @ self.weights["o"][:-1] + self.weights["o"][-1])))

    def gradients(self, x: np.ndarray, live: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        runs = {way: self.run(way, x, live) for way in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        error = (1 / (1 + np.exp(-(both @ self.weights["o"][:-1] + self.weights["o"][-1]))) - truth) * live / live.sum()
        out = {"o": np.append(np.einsum("tp,tps->s", error, both), error.sum())}
        for way, at in (("f", 0), ("b", STATE)):
            pull = error[:, :, None] * self.weights["o"][at : at + STATE]
            dh, dc = np.zeros((2, x.shape[1], STATE), np.float32)
            through = np.zeros((*x.shape[:2], 4 * STATE), np.float32)
            before = np.zeros((*x.shape[:2], STATE), np.float32)
            for t in range(len(x) - 1, -1, -1) if way == "f" else range(len(x)):
                h, c, i, f, o, g, new = runs[way][1][t]
                on, bent = live[t][:, None], np.tanh(new)
                dh = dh + pull[t]
                to_c = on * (dc + dh * o * (1 - bent**2))
                gates = np.concatenate([to_c * g * i * (1 - i), to_c * c * f * (1 - f), on * dh * bent * o * (1 - o), to_c * i * (1 - g**2)], 1)
                through[t], before[t] = gates, h
                dh, dc = gates @ self.weights[way + "h"].T + ~on * dh, to_c * f + ~on * dc
            out[way + "x"] = np.einsum("tpi,tpg->ig", x, through, optimize=True)
            out[way + "h"] = np.einsum("tps,tpg->sg", before, through, optimize=True)
            out[way + "c"] = through.sum((0, 1))
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array (time, page, input), and which blocks exist."""
    time = max(len(p) for p in pages)
    x, live = np.zeros((time, len(pages), pages[0].shape[1]), np.float32), np.zeros((time, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], live[: len(page), i] = page, True
    return x, live


#: Layouts for training pages: what wraps main text, and what wraps the rest. {} is where the inner part goes.
MAIN_WRAPS = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main-content">{}</div>',
    '<div class="post-body entry">{}</div>', '<section class="article text">{}</section>', '<div id="story"><div class="body">{}</div></div>', "<div>{}</div>",
)
OTHER_WRAPS = {
    "links": (
        "<nav>{}</nav>", '<div class="menu">{}</div>', '<ul id="navigation">{}</ul>', '<header class="site-header">{}</header>', '<div class="breadcrumb">{}</div>',
        '<aside class="sidebar">{}</aside>', '<div class="related links">{}</div>', '<div class="share social tags">{}</div>', "<footer>{}</footer>",
    ),
    "text": (
        "<header>{}</header>", '<div class="header">{}</div>', '<div class="ad">{}</div>', '<div class="advert sponsored">{}</div>', '<aside>{}</aside>', '<div class="sidebar widget">{}</div>',
        '<div class="cookie notice">{}</div>', '<div class="banner consent popup">{}</div>', '<div class="newsletter subscribe promo">{}</div>', "<form>{}</form>",
        '<section id="comments">{}</section>', '<div class="comment reply">{}</div>', '<ol class="comments">{}</ol>', "<footer>{}</footer>", '<div class="footer copyright">{}</div>', '<div role="alert" class="notice">{}</div>',
    ),
}


def training_page(texts: list[str], rng: random.Random) -> tuple[str, set[str]]:
    """A page in one of many layouts, filled with given sentences, and the set of its main blocks.

    The sentences keep menus and articles from being told apart by their words;
    what is left to learn are paths, shapes and neighbours.
    """
    serial = iter(range(10**6))
    main: set[str] = set()

    def text(low: int, high: int, is_main: bool = False) -> str:
        words = rng.choice(texts).split() or ["text"]
        at = rng.randrange(len(words))
        out = f"{' '.join((words + words)[at : at + rng.randint(low, high)])} {next(serial)}{rng.choice(['.', '.', '.', ''])}"
        if is_main:
            main.add(out)
        return out

    def other(place: str) -> str:
        kinds = ("links", "text") if place != "inside" else ("text",)
        kind = rng.choice(kinds)
        if kind == "links":
            inner = "".join(f"<li><a href='#'>{text(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
        else:
            inner = "".join(f"<{t}>{text(3, 40)}</{t}>" if t else text(3, 30) for t in rng.choices(["p", "", "div", "h3"], k=1 if rng.random() < 0.6 else 3))
        return rng.choice(OTHER_WRAPS[kind]).format(inner)

    def body() -> str:
        parts = [f"<h1>{text(3, 12, True)}</h1>"]
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            tag = rng.choices(["p", "h2", "blockquote", "li", "pre", "td"], [20, 3, 1, 2, 1, 1])[0]
            inner = text(1 if tag != "p" else 2, 90 if tag == "p" else 14, True)
            parts.append(f"<{tag}>{inner}</{tag}>")
            if rng.random() < 0.04:
                parts.append(other("inside"))
        return "".join(parts)

    above, below = ("".join(other("outside") for _ in range(rng.randint(0, 4))) for _ in range(2))
    return f"<html><head><title>{text(2, 6)}</title></head><body>{above}{rng.choice(MAIN_WRAPS).format(body())}{below}</body></html>", main


def trained(texts: list[str], pages: int = 1500, batch: int = 50, epochs: int = 5, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
    """Fit the labeller on made layouts by stochastic gradient descent with Adam steps."""
    rng = random.Random(seed)
    examples = []
    for _ in range(pages):
        html, main = training_page(texts or ["text"], rng)
        found = blocks(html)
        examples.append((inputs(found), np.array([b[0] in main for b in found], np.float32)))
    examples.sort(key=lambda e: len(e[0]))
    batches = [examples[i : i + batch] for i in range(0, len(examples), batch)]
    model = BlockLabeller(examples[0][0].shape[1])
    mean, square, step = {k: 0.0 for k in model.weights}, {k: 0.0 for k in model.weights}, 0
    for _ in range(epochs):
        rng.shuffle(batches)
        for chosen in batches:
            x, live = padded([e[0] for e in chosen])
            truth = np.zeros(live.shape, np.float32)
            for i, (_, labels) in enumerate(chosen):
                truth[: len(labels), i] = labels
            step += 1
            for k, g in model.gradients(x, live, truth).items():
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                model.weights[k] = (model.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def main_text(pages: DataFrame, sample: int = 200) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Blocks are the longest runs of text without a block element between them;
    white space within one becomes one space, and one space joins the blocks
    that the network takes for main text. It learns from made-up layouts that
    are filled with the words of at most ``sample`` pages, picked by the hash of
    their id.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null
    or empty html gives an empty text. Repeated rows give equal rows.
    """
    picked = pages.where("html is not null").select("page_id", F.substring("html", 1, 20_000).alias("html")).orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()
    model = trained([b[0] for row in picked for b in blocks(row["html"])])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = [blocks(html) for html in rows.column("html").to_pylist()]
                texts = [""] * len(found)
                by_length = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
                for k in range(0, len(by_length), 64):
                    some = by_length[k : k + 64]
                    chances = model.chances(*padded([inputs(found[i]) for i in some]))
                    for j, i in enumerate(some):
                        texts[i] = " ".join(b[0] for b, c in zip(found[i], chances[:, j]) if c > 0.5)
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(extract, "page_id long, url string, text string")
