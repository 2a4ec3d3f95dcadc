"""Language identification with a small convolutional network over bytes.

The network slides filters of two, three and four bytes over fixed-length
windows, keeps each filter's largest response and classifies those with a
softmax layer.  It is trained in NumPy on a bounded sample of labelled text;
prediction runs over windows that cover every byte of a document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import carried, columns_of, map_batches

WINDOW = 256
WIDTHS = (3, 4, 2)
FILTERS = 8
UNDETERMINED = "und"
#: First letters of other scripts, and how many letters each has.
SCRIPTS = [(0x370, 60), (0x410, 60), (0x5D0, 27), (0x620, 40), (0x905, 50), (0xE01, 46), (0x3041, 80), (0x4E00, 3000), (0xAC00, 3000)]


@dataclass
class LanguageModel:
    """Trained weights: one table of byte responses per filter offset, and the output layer."""

    languages: list[str]
    offsets: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to two neighbouring bytes at once: a filter's first two, and those after."""
        a3, b3, c3, a4, b4, c4, d4, a2, b2 = self.offsets
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
        zero = np.zeros((256, FILTERS), np.float32)
        front, rear = [pair(a3, b3), pair(a4, b4), pair(a2, b2)], [pair(c3, zero), pair(c4, d4), pair(zero, zero)]
        return np.hstack(front), np.hstack(rear)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text (the last one ends with it), and each text's first window."""
    data = np.frombuffer(b"".join(text.ljust(WINDOW) for text in texts), np.uint8)
    sizes = np.array([max(len(text), WINDOW) for text in texts], np.int64)
    begins, counts = np.cumsum(sizes) - sizes, -(-sizes // WINDOW)
    first = np.cumsum(counts) - counts
    number = np.arange(counts.sum()) - np.repeat(first, counts)
    starts = np.repeat(begins, counts) + np.minimum(number * WINDOW, np.repeat(sizes - WINDOW, counts))
    return np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts], first


def sample_windows(df: DataFrame, text_col: str, lang_col: str, per_language: int, windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About ``per_language`` labelled texts of each language, up to ``windows`` windows of each.

    Returns the windows, their languages, and which are of the fifth of the texts that can be held out.
    """
    labelled = df.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # One number for each language, as the model has too; without it, no text needs a shuffle to be drawn.
    counts = [F.lit(x) for row in labelled.groupBy("lang").count().collect() for x in row]
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    chosen = labelled.where(share * F.create_map(*counts)[F.col("lang")] < per_language) if counts else labelled

    def make():
        def work(batch):
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                cut, _ = _windows([text.encode()])
                held = zlib.crc32(text.encode()) % 5 == 0
                rows += [(lang, cut[at].tobytes(), held) for at in np.unique(np.linspace(0, len(cut) - 1, windows).astype(int))]
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows]), pa.array([x[1] for x in rows], pa.binary()), pa.array([x[2] for x in rows], pa.bool_())], ["lang", "window", "held"])

        return work

    rows = sorted(map(tuple, map_batches(chosen.select("lang", "text"), make, "lang string, window binary, held boolean").collect()))
    if not rows:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, object), np.zeros(0, bool)
    return np.frombuffer(b"".join(bytes(x[1]) for x in rows), np.uint8).reshape(-1, WINDOW), np.array([x[0] for x in rows], object), np.array([x[2] for x in rows], bool)


def fit(windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train the network with Adam on labelled windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(np.array(languages, object), labels)
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    total = FILTERS * len(WIDTHS)
    weights = [rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(sum(WIDTHS))]
    weights += [np.zeros(total, np.float32), rng.normal(0, 0.2, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows, columns = np.arange(batch)[:, None], np.arange(FILTERS)[None, :]
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), batch)])
        data, grads = windows[pick], [np.zeros_like(w) for w in weights]
        pooled, peaks, at = np.empty((batch, total), np.float32), [], 0
        for number, width in enumerate(WIDTHS):
            size = WINDOW - width + 1
            response = sum(weights[at + k][data[:, k : k + size]] for k in range(width))
            peaks.append((at, width, response.argmax(axis=1)))
            pooled[:, number * FILTERS : (number + 1) * FILTERS] = response.max(axis=1)
            at += width
        active = pooled + weights[-3]
        hidden = np.maximum(active, 0)
        scores = hidden @ weights[-2] + weights[-1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(batch), target[pick]] -= 1
        chance /= batch
        grads[-1], grads[-2] = chance.sum(axis=0), hidden.T @ chance
        back = (chance @ weights[-2].T) * (active > 0)
        grads[-3] = back.sum(axis=0)
        for number, (at, width, peak) in enumerate(peaks):
            part = back[:, number * FILTERS : (number + 1) * FILTERS]
            for k in range(width):
                np.add.at(grads[at + k], (data[rows, peak + k], columns), part)
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel([str(x) for x in languages], weights[:-3], weights[-3], weights[-2], weights[-1])


def train(df: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, windows: int = 4) -> LanguageModel | None:
    """Fit a model on a sample of about ``per_language`` texts of each language.

    That bound holds the sample, and so the driver's work, at one size however
    large ``df`` is.  Rows without a language or without a letter are left out;
    the result is None if no row is left.
    """
    data, labels, _ = sample_windows(df, text_col, lang_col, per_language, windows)
    return fit(data, labels) if len(data) else None


def unlike_windows(windows: np.ndarray, seed: int = 9) -> np.ndarray:
    """Windows of the same shape in no language: letters shuffled, drawn at random, exchanged for others, or of another script."""
    rng = np.random.default_rng(seed)
    latin, out = list("abcdefghijklmnopqrstuvwxyz"), []
    for at, window in enumerate(windows):
        text = window.tobytes().decode(errors="ignore").lower()
        if 2 * sum(map(str.isalpha, text)) < len("".join(text.split())) or not text.strip():
            continue
        if at % 4 == 0:
            new = "".join(rng.permutation(list(text)))
        elif at % 4 == 1:
            new = "".join(latin[rng.integers(26)] if c.isalpha() else c for c in text)
        elif at % 4 == 2:
            other = dict(zip(latin, rng.permutation(latin), strict=True))
            new = "".join(other.get(c, c) for c in text)
        else:
            first, count = SCRIPTS[rng.integers(len(SCRIPTS))]
            new = "".join(chr(first + int(rng.integers(count))) if c.isalpha() else c for c in text)
        out.append(np.frombuffer(new.encode()[:WINDOW].ljust(WINDOW), np.uint8))
    return np.array(out, np.uint8).reshape(-1, WINDOW)


def chances(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Each window's chance of each language."""
    peaks, at = [], 0
    for width in WIDTHS:
        size = WINDOW - width + 1
        peaks.append(sum(model.offsets[at + k][windows[:, k : k + size]] for k in range(width)).max(axis=1))
        at += width
    scores = np.maximum(np.hstack(peaks) + model.bias, 0) @ model.output + model.output_bias
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def train_to_reject(df: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, windows: int = 4) -> tuple[LanguageModel | None, float]:
    """A model that also knows text in none of its languages, as ``und``, and the score from which to believe that.

    At least 99.5 % of the windows of labelled texts held out from training
    score no more than that.  Without such texts nothing is to be rejected
    (a bound of 1), and without labels there is no model.
    """
    data, labels, held = sample_windows(df, text_col, lang_col, per_language, windows)
    if not len(data):
        return None, 1.0
    for lang in set(labels):  # every language is learned, however few texts it has
        if held[labels == lang].all():
            held[labels == lang] = False
    unlike = unlike_windows(data[~held][::2])
    model = fit(np.vstack([data[~held], unlike]), np.concatenate([labels[~held], np.full(len(unlike), UNDETERMINED, object)]))
    clean = data[held & (labels != UNDETERMINED)]
    if not len(clean) or UNDETERMINED not in model.languages:
        return model, 1.0
    wrong = np.concatenate([chances(model, clean[at : at + 256])[:, model.languages.index(UNDETERMINED)] for at in range(0, len(clean), 256)])
    return model, max(0.5, float(np.quantile(wrong, 0.995, method="higher")))


def identify(df: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns doc_id, lang_pred and score (0 to 1) for every row, and ``kept``, a struct of those in ``keep``.

    The windows' scores are averaged over the whole text.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text if ``model``
    is None.
    """

    names_kept = ["doc_id", "kept"] if keep else ["doc_id"]

    def make():
        import regex

        letter = regex.compile(r"\p{L}").search
        if model:
            front, rear = model.pair_tables()
            names = np.array([*model.languages, UNDETERMINED], object)

        def scores(texts: list[bytes]) -> np.ndarray:
            cut, first = _windows(texts)
            logits = np.empty((len(cut), len(model.languages)), np.float32)
            for at in range(0, len(cut), 64):
                # Positions come first, so that each filter's maximum runs over long rows.
                data = cut[at : at + 64].T.astype(np.int64)
                pairs = data[:-1] * 256 + data[1:]
                response = np.take(front, pairs[:-2], axis=0, mode="clip")
                response += np.take(rear, pairs[2:], axis=0, mode="clip")
                peak = response.reshape(len(response), -1).max(axis=0).reshape(data.shape[1], -1)
                logits[at : at + 64] = np.maximum(peak + model.bias, 0) @ model.output + model.output_bias
            sums = np.add.reduceat(logits.astype(np.float64), first, axis=0)
            mean = sums / np.diff(np.append(first, len(cut)))[:, None]
            chance = np.exp(mean - mean.max(axis=1, keepdims=True))
            return chance / chance.sum(axis=1, keepdims=True)

        def work(batch):
            column = batch.column("kept").field(text_col) if text_col in keep else batch.column("text")
            texts = [text or "" for text in column.to_pylist()]
            known = np.array([bool(model and letter(text)) for text in texts])
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            for part in np.array_split(np.flatnonzero(known), max(1, known.sum() // 500)):
                if len(part):
                    found = scores([texts[i].encode() for i in part])
                    lang[part], score[part] = names[found.argmax(axis=1)], found.max(axis=1)
            kept = [batch.column(name) for name in names_kept]
            return pa.RecordBatch.from_arrays([*kept, pa.array(lang, pa.string()), pa.array(score)], [*names_kept, "lang_pred", "score"])

        return work

    # A text that is carried along anyway is sent once.
    text = [] if text_col in keep else [F.col(text_col).alias("text")]
    docs = df.select(F.col(id_col).alias("doc_id"), *text, *carried(keep))
    return map_batches(docs, make, f"{columns_of(docs, names_kept)}, lang_pred string, score double")
