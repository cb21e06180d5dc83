"""Main-content extraction from web pages using wrapper induction.

Each host's pages are hashed into cohorts of a few dozen, and each cohort is aligned into a wrapper. Text that is
constant within its slot is treated as template. The article is the slot holding most of the variable text, averaged
over the cohort so that a long sidebar or short story on one page doesn't skew the result. Ads and comments also vary;
they are detected by their tags, by conventional class, id and role names, and by their repeated-record structure. Pages
are aligned without pruning. A boilerplate name lowers a container's weight when locating the article, but is not enough
on its own to remove content from it.

Text frequencies are also computed per host, to catch rare layouts and rotating notices that never repeat in a cohort.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.html_tree import HEADINGS, LINKS, TEXT, Node, parse
from rowsieve.llm.stock_texts import iter_node_hashes, find_boilerplate_texts
from rowsieve.llm.wrapper import BOXES, Slot, Wrapper
from rowsieve.settings import get_shuffle_partitions

# Tags, and words in a class, id or role, that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+|[A-Z]?[a-z0-9]+|[A-Z]+")
_PROSE_TAGS = HEADINGS | {
    TEXT,
    LINKS,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
_CONTENT_TAGS = _PROSE_TAGS | {
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "section",
    "td",
    "th",
}
_SENTENCE_END = re.compile(r"[.!?…。！？]\W*$")
_MAX_LABEL_LENGTH = 160

# Text weights for locating the article: containers with article markup or a headline, and repeated records.
_ARTICLE_WEIGHT, _RECORD_WEIGHT = 4.0, 0.1
# Text in boilerplate containers is weighted below even an article that is repeated on every page of a host.
_FURNITURE_WEIGHT = 1e-9
_LEAST_STOCK_WEIGHT = 1e-5
# A container with this share of its text in direct child paragraphs is the article itself, not an ancestor of it.
_OWN_PROSE_SHARE = 0.2
# (minimum page count, minimum share of pages) for text to be constant. Plain paragraphs use stricter thresholds.
_CONSTANT_IN_BOX = (2, 0.6)
_CONSTANT_IN_PROSE = (3, 0.8)
_HOSTS_PER_PARTITION = 16


class _BoilerplateText(NamedTuple):
    """A boilerplate text, found on ``repeats`` of the host's ``pages`` that have content at position ``place``."""

    place: int
    key: int
    repeats: int
    pages: int


def extract_main_text(pages: DataFrame, cohort_size: int = 32) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``text`` with one line per block, and its ``n_chars``.

    A task holds about ``cohort_size`` pages at a time, regardless of host size. Cohorts are assigned by hash, so the
    result doesn't depend on the partitioning.

    Null or empty ``html`` yields empty text, and pages are never truncated. A page whose ``url`` is null or has no host
    is processed on its own. All rows are kept, including duplicates and null ids. Empty input yields empty output, and
    other columns are ignored.
    """

    def extract_cohort(group: pa.Table) -> pa.Table:
        by_hash = {
            row["draw"]: row["stock"]
            for row in group.select(["draw", "stock"]).drop_null().to_pylist()
        }
        group = group.filter(group["stock"].is_null()).sort_by("draw")
        boilerplate = [
            [_BoilerplateText(**text) for text in by_hash.get(key, [])]
            for key in group["draw"].to_pylist()
        ]
        texts = extract_cohort_texts(
            [html or "" for html in group["html"].to_pylist()], boilerplate
        )
        return group.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = pages.select(
        "page_id", "url", F.col("html").alias("text")
    ).schema.toNullable()
    cohorts = _assign_cohorts(pages, cohort_size).groupBy("host", "shard", "cohort")
    return cohorts.applyInArrow(extract_cohort, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _assign_cohorts(pages: DataFrame, cohort_size: int) -> DataFrame:
    """Assign each page a ``cohort``, shuffling the pages once regardless of the number of hosts.

    The largest hosts are salted before the shuffle, using a bounded broadcast table of page counts. Any other host
    fills at most a small part of a partition, so it is counted and split by the same rule after the shuffle. A page's
    boilerplate texts (``stock``) are sent to its cohort as a separate row.
    """
    hostname = F.lower(
        F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    page_hash = F.xxhash64("page_id", "html")
    host_hash = F.when(hostname != "", F.xxhash64(hostname))
    host_counts = (
        pages.groupBy(host_hash.alias("host")).count().orderBy(F.desc("count"), "host")
    )
    largest_hosts = host_counts.limit(
        _HOSTS_PER_PARTITION * get_shuffle_partitions(pages.sparkSession)
    )

    def cohort_id(page_count: Column) -> Column:
        return F.pmod("draw", F.ceil(page_count / cohort_size))

    keyed = pages.select(
        "page_id",
        "url",
        "html",
        page_hash.alias("draw"),
        F.coalesce(host_hash, page_hash).alias("host"),
    )
    rows = keyed.unionByName(
        find_boilerplate_texts(keyed, _page_dedup_key, _CONSTANT_IN_BOX),
        allowMissingColumns=True,
    )
    sharded = rows.join(F.broadcast(largest_hosts), "host", "left").withColumn(
        "shard", cohort_id(F.col("count"))
    )
    shard_page_count = F.count_if(F.isnull("stock")).over(
        Window.partitionBy("host", "shard")
    )
    return sharded.withColumn(
        "cohort", F.coalesce("shard", cohort_id(shard_page_count))
    )


def extract_cohort_texts(
    cohort: Sequence[str], known_boilerplate: Sequence[Sequence[_BoilerplateText]] = ()
) -> list[str]:
    """Return the article text of each page in a single-site cohort, using any ``known_boilerplate`` for each page."""
    pages = [parse(html) for html in cohort]
    wrapper = Wrapper(pages, _page_dedup_key)
    for page in pages:
        _mark_boilerplate(page, wrapper)
    boilerplate: dict[Node, _BoilerplateText] = {}
    for page, texts in zip(pages, known_boilerplate):
        if by_hashes := {(text.place, text.key): text for text in texts}:
            boilerplate |= {
                node: by_hashes[hashes]
                for node, hashes in iter_node_hashes(page)
                if hashes in by_hashes
            }
    shares = _content_shares(pages, wrapper, boilerplate)
    articles = [
        list(_article_blocks(page, wrapper, shares, boilerplate)) for page in pages
    ]

    def is_constant_prose(block: Node) -> bool:
        return _is_constant(
            wrapper.repeats(block), wrapper.witnesses, _CONSTANT_IN_PROSE
        )

    # If most of the prose is constant, the pages are versions of one article and the shared text isn't template.
    same_article = (
        sum(
            b.size if is_constant_prose(b) else -b.size
            for blocks in articles
            for b in blocks
        )
        > 0
    )
    return [
        "\n".join(b.text for b in blocks if same_article or not is_constant_prose(b))
        for blocks in articles
    ]


def _is_constant(repeats: int, page_count: int, thresholds: tuple[int, float]) -> bool:
    return repeats >= max(thresholds[0], thresholds[1] * page_count)


def _is_article(node: Node) -> bool:
    attrs = node.attributes
    return (
        node.tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    )


def _name_words(node: Node) -> set[str]:
    names = (
        " ".join(node.attributes.get(name, "") for name in ("class", "id", "role"))
        if node.attributes
        else ""
    )
    return {word.lower().rstrip(string.digits) for word in _NAME_WORD.findall(names)}


def _is_boilerplate(node: Node, page_size: int) -> bool:
    if node.tag in HEADINGS or (
        node.tag not in _BOILERPLATE_TAGS and not _BOILERPLATE_WORDS & _name_words(node)
    ):
        return False
    # Some sites wrap the whole page in a form, or in a container named after the sidebar inside it.
    subtree_tags = {descendant.tag for descendant in node.walk()}
    return not (
        "main" in subtree_tags
        or ("h1" in subtree_tags and node.tag != "header" and 2 * node.size > page_size)
    )


def _page_dedup_key(page: Node) -> str:
    """Return the text that identifies duplicates of a page, even if their ads and comments differ."""

    def iter_content_texts(node: Node) -> Iterator[str]:
        for child in node.children:
            if child.text:
                yield child.text
            elif not _is_boilerplate(child, page.size):
                yield from iter_content_texts(child)

    return "\n".join(iter_content_texts(page)) or "\n".join(
        node.text for node in page.walk() if node.text
    )


def _mark_boilerplate(page: Node, wrapper: Wrapper) -> None:
    """Flag containers with boilerplate names, and the labels and site headings inside them. Nothing is removed."""

    def is_label(block: Node, parent: Node, flagged_ancestor: Node) -> bool:
        """Detect bare text, such as an ad, or a byline. Long text is left to cross-page comparison when possible."""
        if block.size > _MAX_LABEL_LENGTH and wrapper.witnesses > 1:
            return False
        if parent.tag not in _CONTENT_TAGS:
            return True
        return flagged_ancestor in headline_parents and not _SENTENCE_END.search(
            block.text[-_MAX_LABEL_LENGTH:]
        )

    def mark(node: Node, in_article: bool, flagged_ancestor: Node | None) -> None:
        in_article = in_article or _is_article(node)
        if node is flagged_ancestor and any(
            child.tag == "h1" for child in node.children
        ):
            headline_parents.add(node)
        for child in node.children:
            if child.text:
                child.is_furniture = flagged_ancestor is not None and is_label(
                    child, node, flagged_ancestor
                )
            elif child.tag == "h1":
                child.is_furniture = flagged_ancestor is not None and not (
                    in_article or _ARTICLE_WORDS & _name_words(flagged_ancestor)
                )
            else:
                child.is_furniture = _is_boilerplate(child, page.size)
                mark(
                    child, in_article, child if child.is_furniture else flagged_ancestor
                )

    headline_parents: set[Node] = set()
    mark(page, in_article=False, flagged_ancestor=None)


def _has_headline(node: Node, wrapper: Wrapper) -> bool:
    """Return whether a container has its own main heading, excluding the constant site name."""
    candidates = (
        inner
        for child in node.children
        for inner in (child.children if child.is_furniture else [child])
    )
    blocks = (
        block
        for child in candidates
        if child.tag == "h1" and not child.is_furniture
        for block in child.children
    )
    return any(
        not _is_constant(wrapper.repeats(block), wrapper.witnesses, _CONSTANT_IN_PROSE)
        for block in blocks
    )


def _find_repeated_records(node: Node, wrapper: Wrapper) -> set[Node]:
    """Return children that look like comments or teasers: similarly structured siblings with mixed element types."""
    by_structure = defaultdict(list)
    for child in node.children:
        if len(child.children) > 1 and child.tag in ("article", "div", "li"):
            parts = [
                part
                for part in child.children
                if child.is_furniture or not part.is_furniture
            ]
            labels = [wrapper.slot_of[part].label for part in parts]
            if (
                len(set(labels)) > 1
                and labels[0] not in ("h1", "h2", "h3", "p")
                and labels[-1] not in ("ol", "ul")
            ):
                by_structure[wrapper.slot_of[child].label, labels[0]].append(child)
    return {
        child
        for children in by_structure.values()
        if len(children) > 1
        for child in children
    }


def _content_shares(
    pages: Sequence[Node], wrapper: Wrapper, boilerplate: dict[Node, _BoilerplateText]
) -> dict[Slot, float]:
    """Return each slot's share of a page's variable non-link text, averaged over the pages that have the slot."""

    def accumulate_weights(node: Node, scale: float, weights: Counter[Slot]) -> float:
        if node.text:
            weight = (
                scale
                * (node.size - node.linked)
                * min(wrapper.repeats(node) ** -3, get_host_weight(node))
            )
        else:
            records = _find_repeated_records(node, wrapper)
            weight = sum(
                accumulate_weights(
                    child, scale * get_multiplier(child, records), weights
                )
                for child in node.children
            )
        weights[wrapper.slot_of[node]] += weight
        return weight

    def get_host_weight(block: Node) -> float:
        # Text that repeats without being constant keeps its weight, since a large host may publish every story twice.
        if (text := boilerplate.get(block)) and _is_constant(
            text.repeats, text.pages, _CONSTANT_IN_BOX
        ):
            return max(_LEAST_STOCK_WEIGHT, text.repeats**-3)
        return 1.0

    def get_multiplier(node: Node, records: set[Node]) -> float:
        if node.is_furniture:
            return 0.0 if node.text else _FURNITURE_WEIGHT
        if node in records:
            return _RECORD_WEIGHT
        is_likely_article = node.tag not in _PROSE_TAGS and (
            _is_article(node) or _has_headline(node, wrapper)
        )
        return _ARTICLE_WEIGHT if is_likely_article else 1.0

    shares = defaultdict(list)
    for page in pages:
        total_weight = accumulate_weights(page, 1.0, weights := Counter())
        for slot, weight in weights.items():
            shares[slot].append(weight / total_weight if total_weight else 0.0)
    return {
        slot: sum(page_shares) / len(page_shares)
        for slot, page_shares in shares.items()
    }


def _find_article(node: Node, wrapper: Wrapper, shares: dict[Slot, float]) -> Node:
    """Find the article node by descending the tree while a single container holds most of the content."""
    while node.children:
        slots = {wrapper.slot_of[child]: child for child in node.children}
        best = max(slots, key=shares.get)
        total_share = sum(shares[slot] for slot in slots)
        prose_share = sum(
            shares[slot]
            for slot, child in slots.items()
            if child.tag in _PROSE_TAGS - HEADINGS
        )
        siblings = [
            wrapper.slot_of[child]
            for child in node.children
            if wrapper.slot_of[child].label == best.label
        ]
        is_repeated = siblings.count(best) > 1 or (
            len(siblings) > 1 and best.label not in ("div", "td", "tr", "table")
        )
        has_headline = node.tag != "body" and _has_headline(node, wrapper)
        is_article = (
            node.tag == "article"
            or has_headline
            or prose_share >= _OWN_PROSE_SHARE * total_share
        )
        if (
            slots[best].tag in _PROSE_TAGS
            or 2 * shares[best] <= total_share
            or is_repeated
        ):
            break
        n_sections = sum(child.tag == "section" for child in node.children)
        is_article_section = (
            _is_article(node) and slots[best].tag == "section" and n_sections > 1
        )
        if (is_article or is_article_section) and not _is_article(slots[best]):
            break
        node = slots[best]
    return node


def _article_blocks(
    page: Node,
    wrapper: Wrapper,
    shares: dict[Slot, float],
    boilerplate: dict[Node, _BoilerplateText],
) -> Iterator[Node]:
    """Yield the article's headline and text blocks, skipping link lists, repeated records and boilerplate."""
    article = _find_article(page, wrapper, shares)
    # If the article has no container of its own, the page's navigation, sidebars and footer still surround it.
    page_chrome = {
        child
        for child in page.children
        if child.is_furniture and child.tag in _BOILERPLATE_TAGS
    }

    def should_skip(node: Node) -> bool:
        is_minor = 2 * shares[wrapper.slot_of[node]] < shares[wrapper.slot_of[article]]
        if is_minor and node in page_chrome:
            return True
        if (
            (node.tag in BOXES or node.is_furniture)
            and is_minor
            and any(_find_repeated_records(inner, wrapper) for inner in node.walk())
        ):
            return True
        return (
            node.tag in ("div", "section", "ul", "ol") or node.is_furniture
        ) and 3 * node.linked > 2 * node.size

    def is_boilerplate_text(block: Node) -> bool:
        slot = wrapper.slot_of[block]
        is_rotating = _is_constant(slot.repeated_blocks, slot.blocks, _CONSTANT_IN_BOX)
        return (
            block in boilerplate
            or is_rotating
            or _is_constant(wrapper.repeats(block), slot.pages, _CONSTANT_IN_BOX)
        )

    def iter_blocks(node: Node, drop_boilerplate: bool) -> Iterator[Node]:
        records = _find_repeated_records(node, wrapper)
        for child in node.children:
            slot = wrapper.slot_of[child]
            if child.is_furniture and (child.text or child in records):
                continue
            if not child.text and not should_skip(child):
                is_minor = 2 * shares[slot] < shares[wrapper.slot_of[article]]
                yield from iter_blocks(
                    child,
                    drop_boilerplate
                    or (
                        is_minor
                        and slot.label not in _PROSE_TAGS
                        and child.tag != "table"
                    ),
                )
            elif child.text and not (drop_boilerplate and is_boilerplate_text(child)):
                yield child

    if not any(node.tag == "h1" for node in article.walk()):
        nodes = list(page.walk())
        preceding = nodes[: nodes.index(article)]
        for headline in [
            node for node in preceding if node.tag == "h1" and not node.is_furniture
        ][-1:]:
            yield from iter_blocks(headline, drop_boilerplate=True)
    blocks = list(iter_blocks(article, drop_boilerplate=False))
    constant_blocks = _find_boilerplate_paragraphs(article, blocks, boilerplate)
    yield from (block for block in blocks if block not in constant_blocks)


def _find_boilerplate_paragraphs(
    article: Node, blocks: list[Node], boilerplate: dict[Node, _BoilerplateText]
) -> set[Node]:
    """Return paragraphs constant across the host, unless they dominate the article and so make it a near-duplicate."""
    matches = {block: boilerplate[block] for block in blocks if block in boilerplate}
    constant = {
        block
        for block, text in matches.items()
        if _is_constant(text.repeats, text.pages, _CONSTANT_IN_PROSE)
    }
    if (
        not constant
        or sum(block.size if block in constant else -block.size for block in blocks) > 0
    ):
        return set()
    # Keep table labels: they repeat wherever the table occurs, but its values are meaningless without them.
    return constant - {
        cell
        for table in article.walk()
        if table.tag == "table"
        for cell in table.walk()
    }
