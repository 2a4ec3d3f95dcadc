"""Find secrets such as access keys in text, without the many strings that only look like them.

Wide patterns collect candidates: long runs of a key's characters, and whatever
stands in quotes after a telling name, short or not.  A random forest then
judges each by its length, its character transitions, how much of it is words of
a dictionary, whether it is a path, and the words beside it.  The forest is
trained from labelled findings.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import carried, columns_of, map_batches, tokenizer_file

#: Unbroken runs of characters that keys are made of, with a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.~-])(?=[A-Za-z+/_=.~-]*[0-9])[A-Za-z0-9+/_=.~-]{16,}(?![A-Za-z0-9+/_=.~-])")
#: Names assigned to within such a run, as in settings files and addresses; what follows must be a candidate by itself.
_NAMES = re.compile(r"(?:[A-Za-z0-9_.~-]+=(?!=))+(?=[A-Za-z+/_=.~-]*[0-9])(?=.{16})")
#: A quoted value that something is set to, and the end of a name that tells of a secret before it.
_QUOTED = re.compile(r"[=:]\s*(?:\"([^\"\n]+)\"|'([^'\n]+)')")
_TELLING = re.compile(r"(?:token|secret|passw(?:or)?d|passphrase|passwd|pwd|api.?key|access.?key|private.?key|credentials?)[\w.-]{0,12}[\"'\]]*\s*$", re.I)
_KEY_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private|credential|bearer|auth", re.I)
_OTHER_WORDS = re.compile(r"sha\d*|md5|commit|checksum|hash|digest|uuid|guid|card|phone|isbn|version|example|file|path|http|image", re.I)
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_KNOWN_START = re.compile(r"AKIA|ASIA|gh[pousr]_|github_pat_|xox[abprs]-|sk[-_]|pk_live|AIza|eyJ|glpat-|SG\.|npm_")
_LETTERS = re.compile(r"[a-z]{4,}")
_HUMPS = re.compile(r"(?<=[a-z])(?=[A-Z])")
_COMMON_PARTS = re.compile(r"example|sample|test|dummy|your|change|insert|placeholder|xxxx|user|name|home|usr|lib|src|main|index|image|page|file|data|the|and|ing|tion|er", re.I)


def read_words(path: str | None = None) -> frozenset[str]:
    """A dictionary: the words of four letters or more in a tokenizer's vocabulary of whole words."""
    with open(path or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return frozenset(word[:-4] for word in vocabulary if re.fullmatch(r"[a-z]{4,}</w>", word))


def candidates(text: str) -> list[tuple[int, int]]:
    """Begin and end of every string in ``text`` that could be a secret, in order, without a name it is assigned to.

    A quoted value after a telling name is one candidate, whatever it is made
    of; if it is a sentence around a long run, only the run is.
    """
    runs = []
    for run in _CANDIDATE.finditer(text):
        name = _NAMES.match(run[0])
        runs.append((run.start() + (name.end() if name else 0), run.end()))
    found, at = [], 0
    for quoted in _QUOTED.finditer(text):
        if _TELLING.search(text, max(0, quoted.start() - 40), quoted.start()):
            begin, end = quoted.span(1 if quoted[1] else 2)
            while at < len(runs) and runs[at][1] <= begin:
                found.append(runs[at])
                at += 1
            last = at
            while last < len(runs) and runs[last][0] < end:
                last += 1
            if last == at or " " not in text[begin:end]:
                found.append((begin, end))
                at = last
    return found + runs[at:]


def covered(value: str, words: frozenset[str]) -> int:
    """How many letters of ``value`` are in words of the dictionary, taking the longest word at each place."""
    total = 0
    for letters in _LETTERS.findall(_HUMPS.sub(" ", value).lower()):
        at = 0
        while at + 4 <= len(letters):
            size = next((n for n in range(min(20, len(letters) - at), 3, -1) if letters[at : at + n] in words), 0)
            total += size
            at += size or 1
    return total


def features(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """What the forest knows of a candidate: itself, its dictionary words and up to 40 characters on both sides."""
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    size = len(value)
    counts = np.bincount(kinds, minlength=4) / size
    _, often = np.unique(list(value), return_counts=True)
    share = often / size
    return [
        size, *counts, sum(a != b for a, b in zip(kinds, kinds[1:])) / size, float(-(share * np.log2(share)).sum()),
        covered(value, words) / size, sum(map(len, _COMMON_PARTS.findall(value))) / size, value.count("/") + value.count("."),
        float(re.fullmatch(r"[0-9a-fA-F]+", value) is not None), float(_KNOWN_START.match(value) is not None), float(_ASSIGNED.search(before) is not None),
        float(_KEY_WORDS.search(before[-24:]) is not None), float(_OTHER_WORDS.search(before[-24:]) is not None), float(after[:1] in ("\"", "'")), value.count("-"),
        value.count(" "), sum(c in "<>{}[]()$*%" for c in value) / size, len(often),
    ]


@dataclass
class Forest:
    """Decision trees as flat arrays: feature (-1: leaf), bound, left child and value of each node; and the dictionary."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    words: frozenset[str]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, bound, child, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                at = node[inner]
                node[inner] = child[at] + (rows[inner, feature[at]] > bound[at])
            total += value[node]
        return total / len(self.trees)


def _grow(rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, depth: int) -> tuple[np.ndarray, ...]:
    nodes, waiting = [[-1, 0.0, 0, 0.0]], [(0, np.arange(len(rows)), 0)]
    while waiting:
        node, here, level = waiting.pop()
        mean = labels[here].mean()
        nodes[node][3] = mean
        if level == depth or len(here) < 4 or mean in (0, 1):
            continue
        best = (mean * (1 - mean) * len(here) - 1e-9, -1, 0.0)
        for feature in rng.choice(rows.shape[1], 5, replace=False):
            order = np.argsort(rows[here, feature], kind="stable")
            values, hits = rows[here[order], feature], np.cumsum(labels[here[order]])
            cut = np.flatnonzero(values[1:] > values[:-1])
            if len(cut):
                left, right, n = hits[cut], hits[-1] - hits[cut], cut + 1
                impurity = left * (1 - left / n) + right * (1 - right / (len(here) - n))
                at = impurity.argmin()
                best = min(best, (impurity[at], int(feature), (values[cut[at]] + values[cut[at] + 1]) / 2))
        if best[1] >= 0:
            above = rows[here, best[1]] > best[2]
            nodes[node][:3] = [best[1], best[2], len(nodes)]
            waiting += [(len(nodes), here[~above], level + 1), (len(nodes) + 1, here[above], level + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
    feature, bound, child, value = zip(*nodes, strict=True)
    return np.array(feature), np.array(bound), np.array(child), np.array(value)


def train_forest(findings: list[tuple[str, str, str, bool]], words: frozenset[str], trees: int = 40, depth: int = 8, seed: int = 5) -> Forest:
    """Fit a forest to findings given as (value, text before, text after, is a secret)."""
    rng = np.random.default_rng(seed)
    rows, labels = np.array([features(*x[:3], words) for x in findings]), np.array([float(x[3]) for x in findings])
    picks = [rng.integers(0, len(rows), len(rows)) for _ in range(trees)]
    return Forest([_grow(rows[pick], labels[pick], rng, depth) for pick in picks], words)


def _named_value(word, text, pick, secret: bool) -> str:
    """A value that may stand in quotes after a telling name: a password, or what forms and settings have in its place."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    if secret:
        return pick([
            word() + text(digits, 1) + word().capitalize() + text(digits, 1), word().capitalize() + text(digits, 4) + pick("!?#$."), pick("-_.").join(word() for _ in range(pick([3, 4, 5]))),
            text(letters + letters.upper() + digits + "!#$%&*?", pick([8, 10, 12, 15])), text(letters + digits, pick([8, 10, 12])), text(digits, pick([6, 8])),
        ])
    return pick([
        word(), word().capitalize(), f"{word()}_{pick(['token', 'password', 'secret', 'key'])}", "your-" + pick(["token", "password", "secret-key", "api-key-here"]), pick(["change", "replace"]) + pick(["me", "-me", "_this"]),
        f"<{word()}>", "${" + word().upper() + "_" + word().upper() + "}", "{{ " + word() + " }}", pick("*x.") * pick([3, 6, 8, 12]), f"<your {word()} here>",
        " ".join(word() for _ in range(pick([2, 3, 5, 8]))).capitalize() + pick(["", ".", "?"]),
    ])


def labelled_findings(words: frozenset[str], count: int = 4000, seed: int = 3) -> list[tuple[str, str, str, bool]]:
    """Findings whose label follows from how they were made; all values are random, none is a real key.

    Secrets are random strings in the formats that services issue, assigned to
    a telling name or with a telling start, and passwords in quotes after such
    a name.  A single word or a sentence there is no secret.  The others are what scanners
    report in vain: checksums, identifiers, card and phone numbers, paths,
    addresses, placeholders and joined words.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    text = lambda letters, size: "".join(pick(letters) for _ in range(size))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    upper, hexa = lower.upper(), digits + "abcdef"
    known = sorted(words)
    word = lambda: pick(known)
    found = []
    for _ in range(count):
        lead = " ".join(word() for _ in range(4)) + " "
        if rng.random() < 0.3:
            secret, quote = bool(rng.random() < 0.5), pick("\"'")
            lead += pick(["", "db_", "my"]) + pick(["token", "secret", "api_key", "password", "passwd", "pwd", "PASSWORD", "access_key", "credential"]) + pick([" = ", "=", ": ", "\": "]) + quote
            found.append((_named_value(word, text, pick, secret), lead[-40:], quote + pick(["", ",", "\n", " " + word()]), secret))
            continue
        if rng.random() < 0.5:
            value = pick([text(hexa, pick([32, 40, 64])), text(lower + upper + digits, int(rng.integers(20, 60))) + "7", text(lower + upper + digits + "+/", 40) + "1"])
            if rng.random() < 0.3:
                value = pick(["AKIA" + text(upper + digits, 15) + "7", "ghp_" + text(lower + upper + digits, 35) + "4", "sk_live_" + text(lower + upper + digits, 24) + "2"])
            else:
                lead += pick(["token", "secret", "api_key", "apikey", "password", "access_key", "auth_token", "client_secret", "credential"]) + pick([" = ", "=", ": ", "\": "]) + pick(["\"", "'", ""])
                if rng.random() < 0.3:  # a settings file or an address: NAME=value without quotes
                    lead = lead.rstrip("\"' =:") + "="
                    lead = lead.upper() if rng.random() < 0.5 else lead
            if rng.random() < 0.1:  # a signed token in three parts, of any length
                value = "eyJ" + ".".join(text(lower + upper + digits + "-_", int(rng.integers(20, 700))) for _ in range(3)) + "1"
            secret = True
        else:
            secret = False
            value = pick([
                text(digits, 16), "-".join(text(hexa, n) for n in (8, 4, 4, 4, 12)) + "0", text(hexa, pick([32, 40, 64])) + "0", f"/{word()}/{word()}/{word()}/{word()}{text(digits, 3)}.png",
                f"{word()}.{word()}-{word()}.example.com{text(digits, 2)}", f"{word()}_{word()}_{word()}_{word()}{text(digits, 2)}", "your-token-goes-here-123", "xxxxxxxxxxxxxxxxxxxx1", "2024-01-15T10:20:30.123456".replace(":", "-"),
            ])
            if rng.random() < 0.05:  # an embedded picture
                value, lead = text(lower + upper + digits + "+/", int(rng.integers(100, 1500))) + "1", lead + "data:image/png;base64,"
                found.append((value, lead[-40:], pick(["\"", ")", " "]), secret))
                continue
            lead += pick(["", "", "commit ", "sha256: ", "md5 = ", "checksum: \"", "uuid: ", "card ", "file = \"", "path: "])
        if rng.random() < 0.15:
            value, lead = value.upper() if not _KNOWN_START.match(value) else value, lead.upper()
        found.append((value, lead[-40:], "\"" if lead[-1] == "\"" else " " + word(), secret))
    return found


def default_forest() -> Forest:
    """A forest trained from ``labelled_findings``, with the dictionary of the folder TOKENIZER_DIR names."""
    words = read_words()
    return train_forest(labelled_findings(words), words)


def scan_secrets(df: DataFrame, forest: Forest, least: float = 0.4, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Secrets in every text, and the text without them.

    Returns doc_id, ``kept`` (a struct of the columns in ``keep``), findings (begin and length in
    characters, value, score; those with a score of at least ``least`` are
    secrets), n_secrets and clean_text, where ``mask`` stands for each secret.
    A text without secrets, also a null or empty one, stays as it is.  Repeated
    rows are each scanned, and an empty table gives an empty one.
    """

    names = ["doc_id", "kept"] if keep else ["doc_id"]

    def make():
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("length", pa.int32()), ("value", pa.string()), ("score", pa.float64())]))

        def work(batch):
            texts = batch.column("text").to_pylist()
            places = [(row, match) for row, text in enumerate(texts) if text for match in candidates(text)]
            found: list[list[dict]] = [[] for _ in texts]
            if places:
                around = lambda row, place: features(texts[row][slice(*place)], texts[row][max(0, place[0] - 40) : place[0]], texts[row][place[1] : place[1] + 40], forest.words)
                for (row, (begin, end)), score in zip(places, forest.score(np.array([around(*x) for x in places])).tolist(), strict=True):
                    found[row].append({"begin": begin, "length": end - begin, "value": texts[row][begin:end], "score": score})
            clean, counts = [], []
            for text, each in zip(texts, found, strict=True):
                secrets = [x for x in each if x["score"] >= least]
                parts, at = [], 0
                for x in secrets:
                    parts += [text[at : x["begin"]], mask]
                    at = x["begin"] + x["length"]
                clean.append("".join([*parts, text[at:]]) if secrets else text)
                counts.append(len(secrets))
            new = [pa.array(found, kind), pa.array(counts, pa.int32()), pa.array(clean, pa.string())]
            return pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *new], [*names, "findings", "n_secrets", "clean_text"])

        return work

    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carried(keep))
    return map_batches(docs, make, f"{columns_of(docs, names)}, findings array<struct<begin:int,length:int,value:string,score:double>>, n_secrets int, clean_text string")
