"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from math import cbrt, erfc, exp, log, log10, sqrt

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    (ASSIGNMENT_PATTERN, 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(row):
    return row[0] is None, row[0]


def find_pattern_spans(text):
    spans = [
        (match.start(), rule_idx, match.end())
        for rule_idx, (pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    rule_names = "assign", "access", "hex"
    return tuple(
        (rule_names[rule_idx], start, end) for start, rule_idx, end in sorted(spans)
    )


def randomness_score(token, alphabet):
    """Return the unrounded ``-10 log10`` of the combined uniformity, runs and serial p-values."""

    def char_class(symbol):
        return symbol.isdigit(), symbol.isupper(), symbol.islower()

    def normal_sf(z_score):
        return erfc(z_score / sqrt(2)) / 2

    size = len(alphabet)
    n_pairs = len(token) - 1
    expected = len(token) / len(alphabet)
    chi_squared = sum(
        (token.count(symbol) - expected) ** 2 / expected for symbol in alphabet
    )
    cbrt_variance = 2 / (9 * (size - 1))
    p_uniform = normal_sf(
        (cbrt(chi_squared / (size - 1)) - 1 + cbrt_variance) / sqrt(cbrt_variance)
    )

    classes = [list(chars) for _, chars in groupby(alphabet, char_class)]
    p_pair, p_triple = (
        sum((len(chars) / size) ** power for chars in classes) for power in (2, 3)
    )
    n_same_class = sum(
        char_class(left) == char_class(right) for left, right in pairwise(token)
    )
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair**2
    )
    p_runs = 2 * normal_sf(abs(n_same_class - n_pairs * p_pair) / sqrt(variance))

    ranks = {
        symbol: chars.index(symbol) - (len(chars) - 1) / 2
        for chars in classes
        for symbol in chars
    }
    lag_sum = sum(ranks[left] * ranks[right] for left, right in pairwise(token))
    p_serial = 2 * normal_sf(
        abs(lag_sum) * size / sum(v * v for v in ranks.values()) / sqrt(n_pairs)
    )
    neg_log_p = -sum(map(log, (p_uniform, p_runs, p_serial)))
    return -10 * log10(exp(-neg_log_p) * (1 + neg_log_p + neg_log_p**2 / 2))


def flag_repeated_windows(sequences, width):
    """Return a mask per sequence of the items in a window that repeats within or across sequences."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + width] = [True] * width
    return masks


def flag_ngram_overlap(rows, n):
    """Return whether each row shares a word n-gram with a row that has a different id."""
    texts = [tuple(words_of(row[1])) for row in rows]
    ids_by_ngram = defaultdict(set)
    ngrams = [[words[i : i + n] for i in range(len(words) - n + 1)] for words in texts]
    for row, row_ngrams in zip(rows, ngrams):
        for ngram in row_ngrams:
            ids_by_ngram[ngram].add(row[0])
    return [
        any(len(ids_by_ngram[ngram]) > 1 for ngram in row_ngrams)
        for row_ngrams in ngrams
    ]


def find_true_runs(mask):
    """Return the start and exclusive end of each run of true values."""
    runs = [
        list(run)
        for is_true, run in groupby(range(len(mask)), mask.__getitem__)
        if is_true
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[i : i + width]) for i in starts}


def find_near_duplicate_groups(texts, threshold_pct=75, width=5):
    """Return each text's connected component in the Jaccard similarity graph, as a set of indices."""
    shingles = [get_shingles(text, width) for text in texts]
    groups = [{i} for i in range(len(shingles))]
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    return groups


class KneserNey:
    """Reference interpolated Kneser-Ney trigram model, backed by dictionaries."""

    START, END = ("start",), ("end",)

    def __init__(self, texts, discount_fn):
        self.counts = {
            3: Counter(gram for text in texts for gram in self.trigrams(text))
        }
        for order in (2, 1):
            self.counts[order] = Counter()
            for gram, count in self.counts[order + 1].items():
                self.counts[order][gram[1:]] += count if gram[1] == self.START else 1
        self.size = len({word for text in texts for word in words_of(text)}) + 2
        self.discounts = {
            order: (0, *discount_fn(Counter(counts.values())))
            for order, counts in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for order, counts in self.counts.items():
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.freed[gram[:-1]] += self.discounts[order][min(count, 3)]

    def trigrams(self, text):
        words = [self.START, self.START, *words_of(text), self.END]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, gram):
        if not gram:
            return 1 / self.size
        lower_order_prob = self.probability(gram[1:])
        count = self.counts[len(gram)][gram]
        if not self.totals[gram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(gram)][min(count, 3)]
        return (
            discounted_count + self.freed[gram[:-1]] * lower_order_prob
        ) / self.totals[gram[:-1]]

    def perplexity(self, text):
        grams = self.trigrams(text)
        return exp(-sum(log(self.probability(gram)) for gram in grams) / len(grams))
