"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

Article content has a high text-to-tag ratio and little link text. Each block gets a density score
reflecting both, and the block with the highest sum of child densities is the article's main block.
The minimum density on the path from that block to the body is the page's threshold, which decides
which sibling blocks to include and which link lists to drop.

Blocks whose markup identifies them as boilerplate (navigation, adverts, comments, etc.) count as
link text, so a long comment thread cannot outscore a short article. Extraction needs no shuffle.
"""

from collections.abc import Iterator
from math import e, log

from pyspark.sql import DataFrame

from issuetrail.llm.batches import Slice, map_slices, text_bytes
from issuetrail.llm.markup import (
    CONTAINER_TAGS,
    HEADINGS,
    TEXT_BLOCKS,
    Block,
    parse_blocks,
)

# Minimum text length, relative to the main block, for a same-type sibling to continue the article.
_CONTINUATION_SHARE = 0.25


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html` for each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined in document order with a blank line. Malformed HTML is parsed as leniently as in a
    browser, with no length or depth limit. Ties for the main block go to the first candidate.

    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently,
    regardless of id and url, and other columns are ignored. Empty input produces an empty result.
    """
    html_df = pages_df.select("page_id", "url", text_bytes("html"))
    return map_slices(html_df, _extract_slice, "text string", keep=["page_id", "url"])


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    blocks = parse_blocks(html)
    _propagate_boilerplate(blocks)
    _compute_densities(blocks)
    candidates = _find_content_candidates(blocks)
    if not candidates:
        return ""
    path = list(_path_to_body(max(candidates, key=lambda block: block.density_sum)))
    threshold = min(block.density for block in path)
    return "\n\n".join(
        filter(
            None, _iter_paragraphs(_select_article_blocks(path, threshold), threshold)
        )
    )


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, body: Block
) -> float:
    """Compute characters per tag, penalised by link density relative to the whole page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    plain_chars = max(chars - link_chars, 1)
    link_penalty = (
        chars / plain_chars * link_chars + max(body.link_chars, 1) / body.chars * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    # Keep the log base away from 1, or a short text on a page without links would dominate.
    return chars / tags * log(inverse_link_ratio, log(max(link_penalty, e) + e))


def _extract_slice(part: Slice) -> dict:
    return {
        "text": [
            extract_page_text((html or b"").decode(errors="replace"))
            for html in part.texts()
        ]
    }


def _propagate_boilerplate(blocks: list[Block]) -> None:
    """Propagate the boilerplate flag to descendants, exempting page wrappers (forms, layouts)."""
    plain_chars = {
        b: 0 if b.tag in HEADINGS else b.chars - b.link_chars for b in blocks
    }
    content_blocks = {block for block in blocks if block.tag in ("h1", "main")}
    for block in reversed(blocks[1:]):
        if block in content_blocks or not block.is_furniture:
            plain_chars[block.parent] += plain_chars[block]
        if block in content_blocks:
            content_blocks.add(block.parent)
    for block in blocks[1:]:
        is_wrapper = (
            block in content_blocks
            and block.tag != "header"
            and 2 * plain_chars[block] > plain_chars[blocks[0]]
        )
        block.is_furniture = block.parent.is_furniture or (
            block.is_furniture and not is_wrapper
        )


def _compute_densities(blocks: list[Block]) -> None:
    """Aggregate counts bottom-up, then set each block's `density` and `density_sum`."""
    direct_counts = {}
    for block in blocks:
        if block.is_furniture:
            block.link_chars = block.chars
        direct_counts[block] = _counts(block)
        block.has_title = block.tag == "h1" and block.chars > block.link_chars
        block.has_prose = (
            block.tag not in HEADINGS and block.chars > 2 * block.link_chars
        )
    for block in reversed(blocks[1:]):
        block.parent.has_title |= block.has_title
        block.parent.has_prose |= block.has_prose
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars
        block.parent.tags += block.tags + 1
        block.parent.link_tags += block.link_tags + block.is_furniture
    for block in blocks:
        if not block.is_furniture:
            block.density = composite_density(*_counts(block), blocks[0])
            block.density_sum += composite_density(*direct_counts[block], blocks[0])
            if block.parent:
                block.parent.density_sum += block.density


def _counts(block: Block) -> tuple[int, int, int, int]:
    return block.chars, block.link_chars, block.tags, block.link_tags


def _find_content_candidates(blocks: list[Block]) -> list[Block]:
    """Return blocks with non-link text, preferring those in a titled `<article>` or `<main>`."""
    article_blocks = set()
    for block in blocks:
        if block.parent in article_blocks or (
            block.has_title and block.tag in ("article", "main")
        ):
            article_blocks.add(block)
    candidates = [
        b for b in blocks if b.chars > b.link_chars and b.tag not in TEXT_BLOCKS
    ]
    return [block for block in candidates if block in article_blocks] or candidates


def _path_to_body(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _select_article_blocks(path: list[Block], threshold: float) -> list[Block]:
    """Expand the top-scoring block `path[0]` into the article's blocks, in document order."""
    articles = [block for block in path if block.tag == "article"]
    standalone_blocks = [
        block for block in path if block.tag not in CONTAINER_TAGS | TEXT_BLOCKS
    ]
    main_block = (articles or standalone_blocks)[0]

    def is_content(block: Block, ancestor: Block) -> bool:
        if block.is_furniture or 2 * block.link_chars >= block.chars:
            return False
        if block.tag in TEXT_BLOCKS | CONTAINER_TAGS:
            return block.parent.parent is not None and block.tag != "tr"
        is_same_type = (block.tag, block.kind) == (ancestor.tag, ancestor.kind)
        is_section = block.tag == "section" or block.kind
        is_long = (
            block.chars >= _CONTINUATION_SHARE * main_block.chars
            and block.density >= threshold
        )
        return is_same_type and bool(is_section or (is_long and not has_title))

    selected, has_title = [main_block], main_block.has_title
    for ancestor in [] if articles else path[path.index(main_block) : -1]:
        siblings = ancestor.parent.children()
        index = siblings.index(ancestor)
        titles = (
            []
            if has_title
            else [block for block in siblings[:index] if block.has_title][-1:]
        )
        preceding = [
            block
            for block in siblings[:index]
            if block in titles or is_content(block, ancestor)
        ]
        selected = (
            preceding
            + selected
            + [block for block in siblings[index + 1 :] if is_content(block, ancestor)]
        )
        has_title = has_title or bool(titles)
        if ancestor.parent.tag == "main" or (has_title and len(siblings) > 1):
            break
    return selected


def _iter_paragraphs(roots: list[Block], threshold: float) -> Iterator[str]:
    """Yield each block's text under `roots`, skipping boilerplate and low-density link lists."""
    stack, fragments = [None, *reversed(roots)], []
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            continue
        yield " ".join("".join(fragments).split())
        fragments = []
        if node and not node.is_furniture and not _is_link_list(node, threshold):
            stack += [None, *reversed(node.content)]


def _is_link_list(block: Block, threshold: float) -> bool:
    if block.has_prose or block.tag in TEXT_BLOCKS or block.tag in ("td", "th", "tr"):
        return False
    return block.density <= threshold and 2 * block.link_chars > block.chars
