"""The main text of web pages, found by a conditional random field over their blocks of text.

A page is cut into its leaf blocks. Each block is described by the elements around it (what their names,
classes and roles say they are for) and by its text. A linear-chain model over the blocks of a page,
trained on pages whose markup names the article outright, labels every block as article or not; Viterbi
decoding finds the best labels of a whole page at once.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.tables import read

TRAINING_PAGES = 200
TRAINING_CHARS = 10_000
STEPS = 120
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|svg|iframe|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^<>\"']*+(?:\"[^\"]*\"[^<>\"']*+|'[^']*'[^<>\"']*+)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>", re.S | re.I)
CLOSED = re.compile(r"(?:-->|</[a-z]+\s*>)\Z", re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = set("article main content story entry post".split())
REMARKS = set("comment comments reply replies discussion disqus respond".split())
OF_POSTS = set("post entry story open closed".split())  # an article may say that it takes remarks without being one
AROUND = set("""nav navbar navigation menu footer sidebar aside complementary breadcrumb breadcrumbs ad ads advert adverts advertisement
    banner promo sponsor sponsored cookie cookies consent notice alert popup modal dialog newsletter subscribe subscription form search
    login signup share sharing social related recommended pagination pager toolbar widget copyright contentinfo hidden""".split())


def purpose(tag: str, attributes: str, outer: str) -> str:
    """What an element is for: "article", "around" (everything else on a page), "remarks", or as outside it."""
    if outer == "remarks" or tag in ("body", "html"):
        return outer
    words = {tag}
    for name, value in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name = name.lower()
        words |= {w.lower() for w in WORD.findall(value)} if name in ("class", "id", "role") else {"hidden"} if value.strip("\"'") != "false" else set()
    if words & REMARKS and not (tag == "article" and words & OF_POSTS):
        return "remarks"
    if words & AROUND or "header" in words and outer != "article":
        return "around"
    return "article" if words & ARTICLE else outer


def blocks_of(html: str | None) -> list[tuple[str, str, str, float]]:
    """(text, tag, purpose, share of the text in links) of each leaf block that has text, in page order."""
    html = html or ""
    blocks: list[tuple[str, str, str, float]] = []
    stack, pieces, linked, in_link, at = [("", "plain")], [], 0, 0, 0

    def close():
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append((text, stack[-1][0], stack[-1][1], min(linked / len(text), 1.0)))
        pieces.clear()
        linked = 0

    # no tag starts behind the last ">", so only what a comment or script leaves open can reach the end
    tags_end, last = html.rfind(">") + 1, None
    tokens = [*TOKEN.finditer(html, 0, tags_end)]
    if tokens and tokens[-1].end() == tags_end and not (tokens[-1][3] or tokens[-1][6]):
        last = tokens[-1][0]
    open_ended = last is not None and (last.startswith("<!--") or tokens[-1][1]) and not CLOSED.search(last)
    text_end = tags_end if open_ended else (html.find("<!--", tags_end) % (len(html) + 1))
    for m in [*tokens, None]:
        piece = html[at:m.start() if m else text_end]
        if piece:
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        if not m:
            break
        at = m.end()
        end, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("br", "wbr"):
            pieces.append(" " if tag == "br" else "")
        elif tag in INLINE:
            in_link = max(in_link + (-1 if end else 1), 0) if tag == "a" else in_link
        else:
            close()
            in_link = 0
            if end:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in EMPTY:
                if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][0] == tag:
                    stack.pop()  # these end where the next one starts
                stack.append((tag, purpose(tag, attributes, stack[-1][1])))
    close()
    return blocks


HEADINGS, ITEMS = {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "dt", "dd", "td", "th"}
FEATURES = ["always", "article", "around", "links", "paragraph", "heading", "item", "no sentence end", "under 5 words",
            "under 15 words", "over 40 words", "sign", "first", "last"]


def features(blocks: list[tuple[str, str, str, float]], seen: str = "article around") -> np.ndarray:
    """One row of numbers for each block; `seen` names the purposes that may show."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for i, (text, tag, role, links) in enumerate(blocks):
        words = text.count(" ") + 1
        role = "around" if role == "remarks" else role
        told = role in seen.split()
        rows[i, :4] = 1, told and role == "article", told and role == "around", links
        if not told:  # the text decides where the markup is silent
            rows[i, 4:] = (tag == "p", tag in HEADINGS, tag in ITEMS, text[-1] not in ".!?…\"'»”。", words < 5, words < 15,
                           words > 40, any(s in text for s in "©|»·"), i == 0, i == len(blocks) - 1)
    return rows


def train_field(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = STEPS, penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Block weights and transition weights of the two labels, by gradient ascent on the likelihood.

    All pages advance together, padded to the longest; forward and backward sums give the chance of each
    label and of each pair of neighbouring labels.
    """
    longest = max((len(y) for _, y in pages), default=0)
    x, y, real = (np.zeros((len(pages), longest, *s)) for s in ((len(FEATURES),), (), ()))
    for i, (rows, labels) in enumerate(pages):
        x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = rows, labels, 1
    y = y.astype(int)
    pair = real[:, 1:] * real[:, :-1]
    truth = np.zeros((2, 2))
    np.add.at(truth, (y[:, :-1], y[:, 1:]), pair)
    one_hot = np.eye(2)[y] * real[..., None]
    weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    squares = [1e-8, 1e-8]
    for _ in range(steps if longest else 0):
        score = np.exp(np.clip(x @ weights, -30, 30)) * real[..., None] + (1 - real[..., None])
        step = np.exp(moves)
        ahead, back = np.ones_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = (ahead[:, t - 1] @ step) * score[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            passed = (back[:, t + 1] * score[:, t + 1]) @ step.T
            back[:, t] = np.where(pair[:, t, None] > 0, passed / passed.sum(1, keepdims=True), 1)
        chance = ahead * back
        chance /= chance.sum(2, keepdims=True)
        both = ahead[:, :-1, :, None] * step * (score[:, 1:] * back[:, 1:])[:, :, None, :]
        both *= (pair / both.sum((2, 3)))[..., None, None]
        slopes = [np.einsum("ptf,ptl->fl", x, one_hot - chance * real[..., None]) / len(pages) - penalty * weights / len(pages) ** 0.5,
                  (truth - both.sum((0, 1))) / len(pages) - penalty * moves / len(pages) ** 0.5]
        for k, target in enumerate((weights, moves)):
            squares[k] = squares[k] + slopes[k] ** 2
            target += 0.5 * slopes[k] / np.sqrt(squares[k])
    return weights, moves


def decode(rows: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> list[int]:
    """The most likely labels of a page's blocks (Viterbi)."""
    (a, b), (c, d) = moves.tolist()
    zero = one = 0.0
    came: list[tuple[int, int]] = []
    for i, (s0, s1) in enumerate((rows @ weights).tolist()):
        if not i:
            zero, one = s0, s1
            continue
        came.append((int(one + c > zero + a), int(one + d > zero + b)))
        zero, one = s0 + max(zero + a, one + c), s1 + max(zero + b, one + d)
    if not len(rows):
        return []
    out = [int(one > zero)]
    for back in reversed(came):
        out.append(back[out[-1]])
    return out[::-1]


def labelled_views(html: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training pages from one whose markup names its article: as it is, with its article unnamed, and without any purposes.

    The hidden views teach the model to judge pages without such markup by their text and links.
    """
    blocks = blocks_of(html)
    labels = np.array([role == "article" for _, _, role, _ in blocks], int)
    return [(features(blocks, seen), labels) for seen in ("article around", "around", "")] if labels.any() else []


def main_texts(pages: DataFrame, labelled: DataFrame | None = None, key: str = "page_id", url: str = "url",
               html: str = "html", training_pages: int = TRAINING_PAGES) -> DataFrame:
    """(key, url, text, n_chars) per row: the article's blocks in page order, joined by one space.

    Trains on at most `training_pages` pages of up to 10,000 characters with named articles, drawn by hash from `labelled` or from the
    pages themselves. If no page names its article, pages are judged by what surrounds each block alone.
    Missing, empty and textless pages give an empty text; repeated rows give equal results.
    """
    source = (labelled if labelled is not None else pages).select(F.col(html).alias("html"))
    sample = source.where((F.length("html") <= TRAINING_CHARS) & F.col("html").rlike("(?i)<(article|main)\\b")).orderBy(F.xxhash64("html")).limit(training_pages)
    views = sample.mapInPandas(_views, "sizes long, x array<double>, y array<int>").toPandas()
    trained = [(np.array(x).reshape(n, -1), np.array(y)) for n, x, y in zip(views["sizes"], views["x"], views["y"])]
    if trained:
        weights, moves = train_field(trained)
    else:
        weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
        weights[:3, 1] = 0.5, 4.0, -4.0

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        def text(page):
            blocks = blocks_of(page)
            return " ".join(b[0] for b, keep in zip(blocks, decode(features(blocks), weights, moves)) if keep)
        return column.map(text, na_action=None)

    return (pages.select(F.col(key), F.col(url), extract(F.coalesce(html, F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def _views(batches):
    for pdf in batches:
        rows = [(len(y), x.ravel().tolist(), y.tolist()) for page in pdf["html"] for x, y in labelled_views(page)]
        yield pd.DataFrame(rows, columns=["sizes", "x", "y"])


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read(spark, folder, "pages"))
