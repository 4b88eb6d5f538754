"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density, link density and
markup. Short blocks cannot be classified that way, so the second pass labels them from their
nearest classified neighbours, since content and boilerplate both occur in contiguous runs
(Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from starmart.llm.frames import AliasedFrame, make_arrow_udf, to_utf8
from starmart.llm.html_blocks import Block, split_blocks
from starmart.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in code points."""

    short_below: int = 70
    long_from: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: bytes) -> str:
        """Return the content blocks of a UTF-8 page, one per line."""
        return "\n".join(
            text for text, _, is_content in self.verdicts(html) if is_content
        )

    def verdicts(self, html: bytes) -> list[tuple[str, str, bool]]:
        """Return each block's text, its first-pass label and whether the second pass keeps it."""
        blocks = split_blocks(html.decode(errors="replace"))
        labels = self._first_pass(blocks)
        return list(
            zip(
                [block.text for block in blocks],
                labels,
                _classify_by_context(blocks, labels),
            )
        )

    def judge(self, block: Block) -> str:
        """Classify a block independently of its neighbours.

        Inside an article, only explicit boilerplate and link-heavy blocks are labelled bad.
        """
        article_level = block.place.article
        link_limit = (
            self.max_link_density_in_article if article_level else self.max_link_density
        )
        if (
            block.place.furniture
            or block.link_density > link_limit
            and not block.place.heading
        ):
            return BAD
        if len(block.text) < self.short_below or block.place.heading:
            return SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_from
        ):
            return GOOD
        return (
            LIKELY if article_level or stop_word_density >= self.few_stop_words else BAD
        )

    def _first_pass(self, blocks: list[Block]) -> list[str]:
        """Classify each block, then mark those outside the main content element as bad."""
        labels = list(map(self.judge, blocks))
        candidates = [
            block.place for block, label in zip(blocks, labels) if label != BAD
        ]
        good_contexts = [
            block.place for block, label in zip(blocks, labels) if label == GOOD
        ]
        titles = [ctx for ctx in candidates if ctx.heading == 1]

        # Suspected boilerplate elements that enclose every title and article are page wrappers.
        content_contexts = titles + [ctx for ctx in candidates if ctx.article]
        content_contexts += [ctx for ctx in good_contexts if not ctx.suspicion]
        wrapper_depth = min((ctx.suspicion for ctx in content_contexts), default=0)
        levels = [
            ctx.article
            for ctx in good_contexts + titles
            if ctx.suspicion <= wrapper_depth
        ]
        content_level = max(levels, default=0)
        return [
            (
                BAD
                if ctx.suspicion > wrapper_depth or ctx.article < content_level
                else label
            )
            for (_, _, ctx), label in zip(blocks, labels)
        ]


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main content, one block per line.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments. Decodes character references and collapses whitespace within each block. Each page is
    parsed in full and independently. Null or empty pages and pages with no article give empty text.
    """
    aliased = AliasedFrame(pages, html=html)
    return aliased.restore(
        aliased.rows, text=make_arrow_udf(rules.main_text, "string")(to_utf8("html"))
    )


def label_blocks(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    page_id: str = "page_id",
    html: str = "html",
) -> DataFrame:
    """Return one row per block for rule tuning: page id, `position`, `text`, `label` and `kept`."""
    label_udf = make_arrow_udf(
        rules.verdicts, "array<struct<text:string, label:string, kept:boolean>>"
    )
    blocks = posexplode(label_udf(to_utf8("html"))).alias("position", "block")
    blocks_df = AliasedFrame(pages, id=page_id, html=html).rows.select("id", blocks)
    return blocks_df.select(col("id").alias(page_id), "position", "block.*")


def _classify_by_context(blocks: list[Block], labels: list[str]) -> list[bool]:
    """Return whether to keep each block, resolving undecided labels from their neighbours.

    A likely block needs one good neighbour. A short block needs two, or one inside an article.
    A heading introduces the content after it, so it depends only on the following neighbour.
    """
    labels = [
        (GOOD if GOOD in neighbours else BAD) if label == LIKELY else label
        for label, *neighbours in zip(labels, *_get_neighbour_labels(blocks, labels))
    ]
    keep_mask = []
    for block, label, before, after in zip(
        blocks, labels, *_get_neighbour_labels(blocks, labels)
    ):
        if label != SHORT:
            keep_mask.append(label == GOOD)
        elif block.place.article:
            keep_mask.append(
                after == GOOD or before == GOOD and not block.place.heading
            )
        else:
            keep_mask.append(after == GOOD and (before == GOOD or block.place.heading))
    return keep_mask


def _get_neighbour_labels(
    blocks: list[Block], labels: list[str]
) -> tuple[list[str], list[str]]:
    """Return the nearest good or bad label before and after each block."""
    pairs = list(zip(blocks, labels))
    return _forward_fill_labels(pairs), _forward_fill_labels(reversed(pairs))[::-1]


def _forward_fill_labels(pairs: Iterable[tuple[Block, str]]) -> list[str]:
    """Return the last good or bad label seen before each block.

    Page boundaries count as bad and article boundaries as good. Boilerplate marked up inside an
    article, such as an advert, is skipped so that it does not interrupt the content.
    """
    filled_labels = []
    last_label = BAD
    article_level = 0
    for (_, _, ctx), label in pairs:
        if ctx.article != article_level:
            last_label = GOOD if ctx.article else BAD
            article_level = ctx.article
        filled_labels.append(last_label)
        is_embedded_boilerplate = ctx.article and (ctx.furniture or ctx.suspicion)
        if label == GOOD or label == BAD and not is_embedded_boilerplate:
            last_label = label
    return filled_labels
