"""Brute-force reference implementations of the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def least(ids):
    return min((value for value in ids if value is not None), default=None)


def find_connected_components(ids, edges):
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [least(ids[node] for node in component) for component in components]


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(tokens) - len(remove_duplicate_spans([text], 3)[0])
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def remove_duplicate_spans(texts, ngram_size):
    """Return each text's words, excluding those covered by an n-gram that occurs more than once in the corpus."""
    tokenized = [words(text) for text in texts]
    counts = Counter(
        ngram for tokens in tokenized for ngram in windows(tokens, ngram_size)
    )
    deduplicated = []
    for tokens in tokenized:
        starts = [
            start
            for start, ngram in enumerate(windows(tokens, ngram_size))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        deduplicated.append(
            [word for position, word in enumerate(tokens) if position not in removed]
        )
    return deduplicated


def build_shingle_set(text, shingle_size):
    tokens = words(lower(text))
    return set(windows(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def is_similar(left, right, threshold):
    threshold = Fraction(str(threshold))
    if (
        not left
        or min(len(left), len(right)) * threshold.denominator
        < max(len(left), len(right)) * threshold.numerator
    ):
        return False
    n_shared = len(left & right)
    return n_shared * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - n_shared
    )


def cluster_by_jaccard(rows, shingle_size, threshold):
    ids = [row[0] for row in rows]
    shingles = [build_shingle_set(row[1], shingle_size) for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if is_similar(shingles[i], shingles[j], threshold)
    ]
    return list(zip(ids, map(len, shingles), find_connected_components(ids, edges)))


def cluster_by_cosine(rows, threshold):
    """Cluster (id, vector, label) rows by cosine similarity and return (id, degree, component, kept) for each."""
    groups = defaultdict(list)
    for position, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            groups[label, len(vector)].append(position)
    edges = []
    for positions in groups.values():
        normalized = np.array(
            [
                np.array(rows[position][1]) / math.hypot(*rows[position][1])
                for position in positions
            ]
        )
        edges += [
            (positions[i], positions[j])
            for i, j in zip(
                *np.nonzero(np.triu(normalized @ normalized.T >= threshold, 1))
            )
        ]
    ids = [row[0] for row in rows]
    degrees = Counter(position for edge in edges for position in edge)
    components = find_connected_components(ids, edges)
    return [
        (ids[i], degrees[i], components[i], ids[i] == components[i])
        for i in range(len(rows))
    ]


def compute_mix_targets(sizes, weight_cycle, budget_ratio, max_copies):
    """Return each source's weighted target size, capped at ``max_copies`` times its entry in ``sizes``."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sources)
    }
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > max_copies * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def compute_unigram_scores(texts, training_texts):
    """Return each text's total, in-vocabulary and training token counts, and its add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    n_training, scores = counts.total(), []
    for text in texts:
        tokens = [*words(lower(text)), None]
        score = sum(
            math.log10((counts[token] + 1) / (n_training + len(counts) + 1))
            for token in tokens
        )
        scores.append(
            (len(tokens), sum(token in counts for token in tokens), n_training, score)
        )
    return scores


class ContextTree:
    """Reference context-tree weighting (CTW) model. A bit's probability is the ratio of two weighted probabilities."""

    def __init__(self, training_texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_estimates = defaultdict(float)
        self.children = defaultdict(set)
        for text in training_texts:
            for context, bit_prefix, bit in self._decisions(text):
                for start in range(depth + 1):
                    node = context[start:], bit_prefix
                    self.log_estimates[node] += self._log_step(node, bit)
                    self.counts[node][bit] += 1
                    if start:
                        self.children[node].add((context[start - 1 :], bit_prefix))

    def score(self, text):
        log_probs = (self._gain(*decision) for decision in self._decisions(text))
        return sum(log_probs) / math.log(10)

    def _decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        for end in range(self.depth, len(data)):
            bits = f"{data[end]:08b}"
            yield from (
                (data[end - self.depth : end], bits[:i], int(bits[i])) for i in range(8)
            )

    def _log_step(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    @cache
    def _log_children(self, node):
        return sum(map(self._log_weighted, self.children[node]))

    def _log_weighted(self, node, node_delta=0.0, child_delta=0.0):
        log_estimate = self.log_estimates[node] + node_delta
        if len(node[0]) == self.depth:
            return log_estimate
        return np.logaddexp(
            log_estimate, self._log_children(node) + child_delta
        ) - math.log(2)

    @cache
    def _gain(self, context, bit_prefix, bit):
        log_prob = 0.0
        for start in range(self.depth + 1):
            node = context[start:], bit_prefix
            log_prob = self._log_weighted(
                node, self._log_step(node, bit), log_prob
            ) - self._log_weighted(node)
        return log_prob
