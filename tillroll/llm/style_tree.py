"""Main-text extraction using a site style tree, based on Yi, Liu and Li (2003).

The DOM trees of a host's pages are merged by path. A node has high content importance if its text
blocks appear on few pages, and high presentation importance if its child layouts vary. Both scores
are entropy-based. Importance is aggregated bottom-up, and low-importance branches are then pruned
from each page. A small host may show an advert or platform notice only once, so a block's
frequency on other hosts also counts. Entropy cannot detect noise that is unique to each page, such
as comments, or any noise on a single-page host, so elements that a page's own markup identifies
as boilerplate are given zero importance.

Nodes are merged with aggregations, so the work for a very large host is distributed across all tasks.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.measures import zero_if_null
from tillroll.llm.page_layout import parse_page
from tillroll.llm.workers import make_arrow_udf, map_slices
from tillroll.sources.scratch import materialize, release

# Presentation importance is weighted by 1 - ATTENUATION_FACTOR ** styles, so nodes with more layouts weigh more.
ATTENUATION_FACTOR = 0.9
# Page count at which block entropy saturates. Normalizing by a large host's page count would miss rotating adverts.
TEMPLATE_PAGES = 16

_NODE_KEY = ["host", "path"]
_ELEMENT_COLUMNS = {
    "host": "string",
    "path": "long",
    "parent": "long",
    "depth": "int",
    "label": "string",
    "style": "long",
    "words": "long",
    "branch_words": "long",
    "blocks": "array<struct<block: long, size: int>>",
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1)
        ),
        F.lit(""),
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_elements(trust_markup: bool, batch: pa.RecordBatch) -> dict:
    """Return one row per page element. Blocks are hashed without their own host name so they match across hosts."""
    rows = []
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        page = parse_page(html, trust_markup)
        blocks = defaultdict(dict)
        for element, text, size in page.blocks:
            blocks[element][_hash_text(text.replace(host, ""))] = size
        for element in page.elements:
            node_fields = (
                host,
                element.path,
                element.parent and element.parent.path,
                element.depth,
                element.label,
            )
            word_counts = (
                0 if element.furniture else element.words
            ), element.branch_words
            rows.append(
                (
                    *node_fields,
                    _hash_text(" ".join(element.children)),
                    *word_counts,
                    list(blocks[element].items()),
                )
            )
    return dict(zip(_ELEMENT_COLUMNS, zip(*rows)))


def _uniform_entropy(num_pages: Column) -> Column:
    """Return the entropy of a block distributed uniformly over ``num_pages`` pages, capped at ``TEMPLATE_PAGES`` pages."""
    return F.log(F.least(num_pages, F.lit(TEMPLATE_PAGES)))


def _block_entropies(elements: DataFrame) -> DataFrame:
    """Compute each node's word-weighted mean block entropy within its host (``spread``) and globally (``wide_spread``)."""
    grouped_blocks = elements.select(*_NODE_KEY, F.inline("blocks")).groupBy(
        *_NODE_KEY, "block"
    )
    blocks = materialize(
        grouped_blocks.agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
    )
    totals = blocks.groupBy("path", "block").agg(
        F.sum("pages").alias("all_pages"), F.count("*").alias("hosts")
    )
    cross_host_blocks = materialize(totals.filter(F.col("hosts") > 1).drop("hosts"))

    def mean_entropy(num_pages: Column) -> Column:
        return F.sum(_uniform_entropy(num_pages) * F.col("size")) / F.sum("size")

    entropy_aggs = [
        mean_entropy(F.col("pages")).alias("spread"),
        mean_entropy(F.coalesce("all_pages", "pages")).alias("wide_spread"),
    ]
    entropies = materialize(
        blocks.join(cross_host_blocks, ["path", "block"], "left")
        .groupBy(*_NODE_KEY)
        .agg(*entropy_aggs)
    )
    release(blocks, cross_host_blocks)
    return entropies


def _merge_nodes(elements: DataFrame, min_share: float) -> DataFrame:
    """Merge elements into per-host template nodes with ``presentation``, ``content`` and ``originality`` scores."""
    word_sums = [F.sum(name).alias(name) for name in ("words", "branch_words")]
    node_cols = [*_NODE_KEY, "parent", "depth", "label"]
    styles = elements.groupBy(*node_cols, "style").agg(
        F.count("*").alias("uses"), *word_sums
    )
    style_entropy = F.log(F.sum("uses")) - F.sum(F.col("uses") * F.log("uses")) / F.sum(
        "uses"
    )
    nodes = styles.groupBy(*node_cols).agg(
        F.sum("uses").alias("pages"),
        F.count("*").alias("styles"),
        style_entropy.alias("presentation"),
        *word_sums,
    )
    nodes = materialize(nodes.filter(F.col("pages") > 1))
    hosts = nodes.filter(F.col("depth") == 0).select(
        "host", F.col("pages").alias("host_pages")
    )

    template = nodes.join(hosts, "host").filter(
        F.col("pages") >= min_share * F.col("host_pages")
    )
    score_cols = {
        "presentation": F.col("presentation") / F.log("host_pages"),
        "content": 1 - zero_if_null("spread") / _uniform_entropy(F.col("host_pages")),
        "originality": 1
        - zero_if_null("wide_spread") / _uniform_entropy(F.lit(TEMPLATE_PAGES)),
    }
    scored_nodes = template.join(
        _block_entropies(elements), _NODE_KEY, "left"
    ).withColumns(score_cols)
    return scored_nodes.drop("spread", "wide_spread", "host_pages")


def _content_importance(nodes: pa.Table) -> np.ndarray:
    """Return each node's ``content`` score, capped at its originality relative to the host's main content node.

    The cap is relative because a mirror's articles also appear on other hosts, so low originality there isn't noise.
    """
    content, originality = (
        nodes[name].to_numpy().round(9) for name in ("content", "originality")
    )
    baseline = originality[np.argmax(content * nodes["words"].to_numpy())]
    return np.minimum(content, originality / baseline) if baseline > 0 else content


def _score_site(threshold: float, nodes: pa.Table) -> pa.Table:
    """Aggregate one host's word-weighted importance bottom-up and flag noisy nodes relative to its main content."""
    nodes = nodes.sort_by([("depth", "descending"), ("path", "ascending")])
    row_by_path = {path: row for row, path in enumerate(nodes["path"].to_pylist())}
    words = nodes["words"].to_numpy()
    branch_words = nodes["branch_words"].to_numpy()
    content = _content_importance(nodes)
    presentation = (1 - ATTENUATION_FACTOR ** nodes["styles"].to_numpy()) * nodes[
        "presentation"
    ].to_numpy()
    # Words in a subtree that belong to no template node are page-specific and get full importance.
    non_template_words = branch_words - words
    weighted_words = content * words
    importance = np.zeros(len(nodes))
    for row, parent in enumerate(map(row_by_path.get, nodes["parent"].to_pylist())):
        subtree_score = (weighted_words[row] + non_template_words[row]) / max(
            branch_words[row], 1
        )
        importance[row] = subtree_score + (1 - subtree_score) * presentation[row]
        if parent is not None:
            weighted_words[parent] += importance[row] * branch_words[row]
            non_template_words[parent] -= branch_words[row]
    main_row = np.argmax(content * words)
    main_weight = content[main_row] * words[main_row]
    cutoff = threshold * (
        1
        if non_template_words.sum() > main_weight
        else content[main_row] if main_weight else 0
    )
    # Never prune the article's ancestors, however much boilerplate they also contain.
    content_per_page = (weighted_words + non_template_words) / nodes["pages"].to_numpy()
    is_minor_branch = 2 * content_per_page < content_per_page[-1]
    scores = {
        "importance": importance,
        "noisy_branch": (importance < cutoff) & is_minor_branch,
        "noisy_text": content < cutoff,
    }
    return pa.table({**dict(zip(nodes.column_names, nodes.columns)), **scores})


def site_style_tree(
    pages: DataFrame,
    threshold: float = 0.5,
    min_share: float = 0.01,
    trust_markup: bool = True,
) -> DataFrame:
    """Build a style tree with one row per ``host`` and template ``path``, from all pages with non-empty ``html``.

    Each node has a ``parent``, a ``label``, counts and four scores from 0 to 1: ``presentation``,
    ``content`` (within the host), ``originality`` (across hosts) and the combined ``importance``.
    ``noisy_branch`` and ``noisy_text`` flag a subtree or a node's own text that scores below ``threshold``
    times the importance of the host's main content, so nothing is pruned if a host's pages are all alike.
    Template nodes must appear on at least two pages and at least ``min_share`` of the host's pages,
    which limits the template to ``1 / min_share`` times the element count of an average page.
    """
    valid_pages = (
        pages.select(extract_host("url").alias("host"), "html")
        .dropna()
        .filter(F.col("html") != "")
    )
    element_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _ELEMENT_COLUMNS.items()
    )
    elements = materialize(
        map_slices(
            valid_pages,
            "html",
            partial(_extract_elements, trust_markup),
            element_schema,
        )
    )
    nodes = _merge_nodes(elements, min_share)
    score_fields = StructType.fromDDL(
        "importance double, noisy_branch boolean, noisy_text boolean"
    )
    schema = StructType([*nodes.schema.toNullable(), *score_fields])
    tree = materialize(
        nodes.groupBy("host").applyInArrow(
            lambda site_nodes: _score_site(threshold, site_nodes), schema
        )
    )
    release(elements)
    return tree


def _extract_main_text(
    html: str, noisy_branches: set[int], noisy_texts: set[int], trust_markup: bool
) -> str:
    page = parse_page(html, trust_markup)
    retained_elements = {None}
    for element in page.elements:
        if element.parent in retained_elements and element.path not in noisy_branches:
            retained_elements.add(element)
    return " ".join(
        text
        for element, text, _ in page.blocks
        if element in retained_elements
        and element.path not in noisy_texts
        and not element.furniture
    )


def with_main_text(
    pages: DataFrame, tree: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Add or replace ``text`` with the main text of each page's ``html``, pruned using its host's style tree.

    The tree is built from ``pages`` if not provided. Blocks are joined with a single space in document
    order. Null or empty HTML yields empty text, and pages without a host are pruned by markup only.
    All input rows are preserved, including duplicates.
    """
    tree = site_style_tree(pages, trust_markup=trust_markup) if tree is None else tree
    path_aggs = [
        F.collect_list(F.when(F.col(flag), F.col("path"))).alias(flag)
        for flag in ("noisy_branch", "noisy_text")
    ]
    noisy_paths = materialize(
        tree.filter("noisy_branch OR noisy_text").groupBy("host").agg(*path_aggs)
    )

    def prune(*columns: pa.Array) -> list[str]:
        return [
            _extract_main_text(
                html or "",
                set(noisy_branches or ()),
                set(noisy_texts or ()),
                trust_markup,
            )
            for html, noisy_branches, noisy_texts in zip(
                *(column.to_pylist() for column in columns)
            )
        ]

    text = make_arrow_udf(pages.sparkSession, prune, "string")(
        "page.html", "noisy_branch", "noisy_text"
    )
    pages_with_host = pages.drop("text").select(
        F.struct("*").alias("page"), extract_host("url").alias("host")
    )
    return pages_with_host.join(noisy_paths, "host", "left").select(
        "page.*", text.alias("text")
    )
