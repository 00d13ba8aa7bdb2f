"""Separate a web page's main content from its boilerplate using a minimum cut.

Each text block is a node between a *content* source and a *boilerplate* sink. The classifier's cost
for each label becomes the capacity of the edge to the opposite terminal. Blocks that are adjacent, or
close in the element tree, are connected by edges that penalise different labels. Maximum flow finds
the minimum-cost labelling, so even a two-word paragraph is kept with the surrounding article.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm.columns import sanitise_text
from aneroid.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from aneroid.session import ship_package

TRAINING_PAGES = 1000
TRAINING_BLOCKS_PER_PAGE = 50
# Classifier weights before training, in feature order: intercept, log text length, link density,
# ends with sentence punctuation, is a paragraph, is a heading.
PRIOR_WEIGHTS = (-3.4, 0.8, -4.0, 0.7, 0.8, 0.8)
_PRIOR_STRENGTH = 0.1
# Clipping bounds for the classifier's log odds, so that they never override boilerplate markup.
_WORST_LOOKS, _BEST_LOOKS = -5.5, 3.0
# Log odds added by the markup: inside boilerplate (the "furniture" role), inside or outside a marked
# article, and inside or outside the densest container when no article is marked.
_FURNITURE = -9.0
_IN_ARTICLE = 2.5
_OUTSIDE_ARTICLE = -4.0
_IN_CORE = 1.5
_OUTSIDE_CORE = -2.0
# Added when only a name suggests boilerplate. A top classifier score plus both neighbour edges outweighs it.
_SUSPECT_LOG_ODDS = -4.5
_ADJACENT, _SIBLING = 2.0, 0.5
_MAX_TREE_DISTANCE = 6
_SENTENCE_CHARS = 60
_NON_CONTENT_ROLES = frozenset({"furniture", "suspect", "header"})
_UNITS_PER_NAT = 100

# Tags and class, id or role keywords that identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer disqus foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Keywords for boilerplate that can also appear inline, followed by class prefixes that describe an
# element's state or category rather than its role.
_INSET_WORDS = frozenset(
    "ad ads advert adverts advertisement banner consent cookie cookies newsletter popup promo sponsored".split()
)
_MODIFIERS = frozenset("category has is no tag topic with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _tokenise_names(names: str) -> list[set[str]]:
    """Split each name into a set of lowercase words, skipping names that start with a modifier."""
    tokenised = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in names.split()
    )
    return [set(words) for words in tokenised if words and words[0] not in _MODIFIERS]


@lru_cache(maxsize=4096)
def _is_inset(names: str) -> bool:
    return any(words & _INSET_WORDS for words in _tokenise_names(names))


@lru_cache(maxsize=4096)
def _infer_roles(tag: str, names: str) -> frozenset[str]:
    if tag in ("html", "body"):
        return frozenset()
    word_sets = _tokenise_names(names)
    roles = {
        "furniture": tag in _BOILERPLATE_TAGS,
        "suspect": any(words & _BOILERPLATE_WORDS for words in word_sets),
        "header": tag == "header" or any(words & _HEADER_WORDS for words in word_sets),
        "article": tag == "article",
        "main": tag == "main",
        "named": any(
            words & _ARTICLE_WORDS and not words & (_BOILERPLATE_WORDS | _HEADER_WORDS)
            for words in word_sets
        ),
    }
    return frozenset(role for role, applies in roles.items() if applies)


def _propagate_roles(
    direct_chars: Counter[Element], elements: Sequence[Element]
) -> dict[Element, frozenset]:
    """Return each element's roles, including those inherited from its ancestors.

    An element with most of the page's non-link text is treated as the article wrapper, despite any
    boilerplate names, if it contains the headline, also has a content name, or almost all other text is
    boilerplate too. A header counts as boilerplate unless it contains an article's headline.
    """
    subtree_chars = direct_chars.copy()
    unflagged = {elements[0]}
    headline_containers = {element for element in direct_chars if element.tag == "h1"}
    for element in reversed(elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
        if element in headline_containers or element.tag == "main":
            headline_containers.add(element.parent)
    for element in elements[1:]:
        if element.parent in unflagged and _infer_roles(
            element.tag, element.names
        ).isdisjoint(_NON_CONTENT_ROLES):
            unflagged.add(element)
    lacks_other_text = (
        sum(
            direct_chars[element]
            for element in unflagged
            if element.tag not in HEADING_TAGS
        )
        < _SENTENCE_CHARS
    )

    element_roles = {elements[0]: frozenset()}
    for element in elements[1:]:
        roles = _infer_roles(element.tag, element.names)
        inherited = element_roles[element.parent]
        if "header" in roles and not (inherited and element in headline_containers):
            roles |= {"furniture"}
        if roles and 2 * subtree_chars[element] > subtree_chars[elements[0]]:
            if element in headline_containers:
                roles -= _NON_CONTENT_ROLES
            elif lacks_other_text or roles & {"named", "main"}:
                roles -= {"suspect"}
        element_roles[element] = inherited | roles if roles else inherited
    return element_roles


def _find_densest_container(
    char_counts: dict[Element, int], elements: Sequence[Element]
) -> set[Element]:
    """Return the element whose children contain the most text, together with its descendants."""
    chars_by_parent: Counter[Element] = Counter()
    for element, n_chars in char_counts.items():
        chars_by_parent[element.parent or element] += n_chars
    subtree = {container for container, _ in chars_by_parent.most_common(1)}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _markup_log_odds(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[float]:
    """Return the markup's contribution to each block's log odds of being content.

    An article role is trusted only if it covers over a quarter of the non-link text outside boilerplate.
    """
    direct_chars: Counter[Element] = Counter()
    for block in blocks:
        direct_chars[block.element] += len(block.text) - block.link_chars
    roles = _propagate_roles(direct_chars, elements)
    content_chars = {
        element: n
        for element, n in direct_chars.items()
        if roles[element].isdisjoint(("furniture", "suspect"))
    }
    for role in ("article", "main", "named"):
        content_elements = {
            element for element in direct_chars if role in roles[element]
        }
        if 4 * sum(content_chars.get(element, 0) for element in content_elements) > sum(
            content_chars.values()
        ):
            bonus, penalty = _IN_ARTICLE, _OUTSIDE_ARTICLE
            break
    else:
        content_elements, bonus, penalty = (
            _find_densest_container(content_chars, elements),
            _IN_CORE,
            _OUTSIDE_CORE,
        )

    def score_element(element: Element) -> float:
        if "furniture" in roles[element]:
            return _FURNITURE
        if "suspect" in roles[element]:
            return _SUSPECT_LOG_ODDS + (0 if element in content_elements else penalty)
        return bonus if element in content_elements else penalty

    return [score_element(block.element) for block in blocks]


def _extract_features(block: Block) -> tuple[float, ...]:
    text, tag = block.text, block.element.tag
    ends_sentence = text.rstrip("\"'”»)")[-1:] in ".!?。"
    log_length = math.log(min(len(text), 500))
    return (
        1.0,
        log_length,
        block.link_chars / len(text),
        ends_sentence,
        tag == "p",
        tag in HEADING_TAGS,
    )


def _extract_training_examples(html: str) -> list[list[float]]:
    """Return ``[label, *features]`` for a sample of the blocks marked up as article or boilerplate."""
    blocks, elements = parse_blocks(html, _is_inset)
    scored = zip(blocks, _markup_log_odds(blocks, elements))
    labelled = [
        (block, logit > 0)
        for block, logit in scored
        if logit <= _SUSPECT_LOG_ODDS or logit == _IN_ARTICLE
    ]
    sampled = labelled[:: len(labelled) // TRAINING_BLOCKS_PER_PAGE + 1]
    return [
        list(map(float, (label, *_extract_features(block)))) for block, label in sampled
    ]


def _fit_logistic_regression(labels: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Minimise the mean log loss by Newton's method, with L2 regularisation towards the prior."""
    prior = weights = np.array(PRIOR_WEIGHTS)
    for _ in range(10):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels)
        weights = weights - np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
    return weights


def fit(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> tuple[float, ...]:
    """Fit the block classifier's weights by logistic regression, regularised towards ``PRIOR_WEIGHTS``.

    Training labels are derived from the markup. The sample is the ``max_pages`` distinct pages with
    the smallest hashes, using at most ``TRAINING_BLOCKS_PER_PAGE`` blocks from each.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def extract_examples(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_training_examples(page.as_py()) for page in html],
            pa.list_(pa.list_(pa.float64())),
        )

    hashed_df = pages.select(sanitise_text("html").alias("html")).withColumn(
        "hash", F.xxhash64("html")
    )
    sample_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sample_df = hashed_df.join(F.broadcast(sample_hashes_df), "hash").dropDuplicates(
        ["hash"]
    )
    rows = np.array(
        sorted(
            row
            for (row,) in sample_df.select(
                F.explode(extract_examples("html"))
            ).collect()
        )
    )
    return (
        tuple(_fit_logistic_regression(rows[:, 0], rows[:, 1:]).tolist())
        if len(rows)
        else PRIOR_WEIGHTS
    )


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut, using Dinic's algorithm.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge to the sink. ``edges`` are undirected ``(node, node, capacity)`` tuples. Ties are broken in
    favour of the sink.
    """
    excess = list(terminal_capacities)
    residual: list[defaultdict[int, int]] = [defaultdict(int) for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] += capacity
        residual[b][a] += capacity
    while True:
        sources = [node for node, remaining in enumerate(excess) if remaining > 0]
        level, level_graph, queue = (
            dict.fromkeys(sources, 0),
            defaultdict(list),
            deque(sources),
        )
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in level:
                    level[neighbour] = level[node] + 1
                    queue.append(neighbour)
                if capacity and level[neighbour] > level[node]:
                    level_graph[node].append(neighbour)
        if all(excess[node] >= 0 for node in level):
            return [node in level for node in range(len(excess))]
        for source in sources:
            path = [source]
            while path and excess[source]:
                node = path[-1]
                if excess[node] < 0:
                    path_edges = list(zip(path, path[1:]))
                    flow = min(
                        excess[source],
                        -excess[node],
                        *(residual[a][b] for a, b in path_edges),
                    )
                    for a, b in path_edges:
                        residual[a][b] -= flow
                        residual[b][a] += flow
                    excess[source] -= flow
                    excess[node] += flow
                    path = [source]
                elif not level_graph[node]:
                    path.pop()
                    if path:
                        level_graph[path[-1]].pop()
                elif residual[node][level_graph[node][-1]]:
                    path.append(level_graph[node][-1])
                else:
                    level_graph[node].pop()


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _build_block_edges(blocks: Sequence[Block]) -> Iterable[tuple[int, int, int]]:
    """Yield edges between adjacent blocks, and between siblings with the same tag and names."""
    last_sibling_index: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        element = block.element
        if index:
            distance = max(_tree_distance(blocks[index - 1].element, element), 2)
            yield index - 1, index, round(_UNITS_PER_NAT * _ADJACENT / distance)
        sibling_key = (element.parent, element.tag, element.names)
        if sibling_key in last_sibling_index:
            yield last_sibling_index[sibling_key], index, round(
                _UNITS_PER_NAT * _SIBLING
            )
        last_sibling_index[sibling_key] = index


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the blocks of a page that the minimum cut labels as content, joined by blank lines."""
    blocks, elements = parse_blocks(html, _is_inset)
    if not blocks:
        return ""
    classifier_log_odds = (
        np.array([_extract_features(block) for block in blocks]) @ weights
    )
    log_odds = np.clip(
        classifier_log_odds, _WORST_LOOKS, _BEST_LOOKS
    ) + _markup_log_odds(blocks, elements)
    is_content = minimum_cut(
        np.rint(log_odds * _UNITS_PER_NAT).astype(int).tolist(),
        _build_block_edges(blocks),
    )
    return "\n\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace the ``text`` column with the main content extracted from ``html``.

    Rows are processed independently and duplicates are kept. A null page, or one with no content,
    yields an empty string. Malformed HTML is parsed on a best-effort basis, and long pages are not
    truncated. Empty input returns no rows.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("STRING")
    def extract_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), weights) for page in html], pa.string()
        )

    return pages.withColumn("text", extract_text(sanitise_text("html")))
