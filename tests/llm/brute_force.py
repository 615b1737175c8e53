"""Row-by-row reference implementations of the corpus operators, written for clarity."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache

import xxhash

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(LOWER_ASCII))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_lowercase_words(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{h:064b}" for h in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(nodes, is_adjacent) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels, unvisited = {}, set(nodes)
    while unvisited:
        queue = [root := min(unvisited)]
        unvisited.remove(root)
        for node in queue:
            labels[node] = root
            neighbours = {
                candidate for candidate in unvisited if is_adjacent(node, candidate)
            }
            queue += neighbours
            unvisited -= neighbours
    return labels


def within_hamming_distance(max_distance: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def compute_text_stats(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


class ContextTree:
    """Reference implementation of context-tree weighting. A bit's probability is the factor by
    which the root's weighted probability would change if the bit were added to the counts.
    """

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        self.log_estimate = defaultdict(float)
        for text in texts:
            for context, prefix, bit in self.decisions(text):
                for level in range(depth + 1):
                    node = (prefix, context[:level])
                    self.log_estimate[node] += self.log_next(node, bit)
                    self.counts[node, bit] += 1
                    if level:
                        self.children[prefix, context[: level - 1]].add(node)
        self.log_weighted = cache(self.log_weighted)
        self.log_gain = cache(self.log_gain)

    def decisions(self, text: str | None):
        data = (
            "\n" * self.depth
            + "".join(f"{w} " for w in split_lowercase_words(text))
            + "\n"
        ).encode()
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for i, bit in enumerate(bits):
                yield data[offset - self.depth : offset][::-1], bits[:i], bit

    def log_next(self, node, bit: str) -> float:
        total = self.counts[node, "0"] + self.counts[node, "1"]
        return math.log((self.counts[node, bit] + 0.5) / (total + 1))

    def mix(self, node, node_log_prob: float, children_log_prob: float) -> float:
        if len(node[1]) == self.depth:
            return node_log_prob
        shift = max(node_log_prob, children_log_prob)
        return shift + math.log(
            (math.exp(node_log_prob - shift) + math.exp(children_log_prob - shift)) / 2
        )

    def log_weighted(self, node) -> float:
        children_log_prob = sum(map(self.log_weighted, self.children[node]))
        return self.mix(node, self.log_estimate[node], children_log_prob)

    def log_gain(self, context: bytes, prefix: str, bit: str, level: int = 0) -> float:
        node = (prefix, context[:level])
        children_log_prob = sum(map(self.log_weighted, self.children[node]))
        children_log_prob += (
            self.log_gain(context, prefix, bit, level + 1) if level < self.depth else 0
        )
        node_log_prob = self.log_estimate[node] + self.log_next(node, bit)
        return self.mix(node, node_log_prob, children_log_prob) - self.log_weighted(
            node
        )

    def score(self, text: str | None) -> float:
        return sum(
            self.log_gain(*decision) for decision in self.decisions(text)
        ) / math.log(10)
