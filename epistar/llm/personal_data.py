"""Find personal data by rules and by labelers that vote without labelled examples.

The base kinds (email, ip, card, phone) are patterns with a check each; a match that
passes its check is always reported. Matches that fail it, long codes such as access
tokens, and numbers without a country code (local phone, account and identity numbers)
are only candidates. Three labelers vote on every candidate and base match: the form of
the match, a gazetteer of cue words before it, and its context. Expectation-maximisation
estimates how reliable each labeler is from how often votes occur together, and gives
each match a probability. Words that mostly stand before announced personal data are
learnt as further cue words, and matches after them count as likely, too. So a bare
number is found after a word that elsewhere announces personal data.

A logistic span classifier trained on these probabilities decides about the candidates.
It sees the votes, learnt words, the kind and how likely spans of the same shape are.

Everything that touches texts is a column expression. What is fitted outside of them is
bounded: vote patterns, learnt words (at most one per ``1 / WORD_SHARE``) and ``BUCKETS``
shapes per kind.

Rows: null and empty texts have no spans; equal texts have equal spans; an empty table
gives an empty result. Offsets count characters (code points), the end exclusive.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.columns import let
from epistar.sources.tables import new_run_folder

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret", "number")
VOTES = ("form", "cue", "context")
#: Words that announce personal data or credentials, by language.
CUES = {
    "en": ["account", "api", "call", "card", "cell", "contact", "email", "fax", "id", "ip", "key", "mail", "mobile",
           "passphrase", "passport", "password", "phone", "pwd", "secret", "ssn", "tel", "telephone", "token"],
    "de": ["anruf", "ausweis", "handy", "karte", "kennwort", "konto", "kontonummer", "mobil", "passwort", "rufnummer",
           "schlüssel", "telefon", "telefonnummer"],
    "fr": ["appeler", "carte", "clé", "compte", "courriel", "jeton", "passeport", "portable", "tél", "téléphone"],
    "es": ["clave", "contraseña", "correo", "cuenta", "llamar", "móvil", "pasaporte", "tarjeta", "teléfono"],
    "it": ["carta", "cellulare", "chiave", "conto", "telefono"],
    "pt": ["cartão", "celular", "chave", "conta", "senha", "telefone", "telemóvel"],
    "nl": ["bellen", "kaart", "mobiel", "rekening", "sleutel", "telefoon", "wachtwoord"],
}
#: A learnt cue word stands before this share of a kind's announced matches at least, and before three.
WORD_SHARE = 0.001
#: Least probability of a match after a learnt cue word.
AFTER_LEARNT = 0.9
#: Hash buckets for the shapes of matches.
BUCKETS = 1024
#: Evidence of a shape is kept as whole log odds from -LIMIT to LIMIT.
LIMIT = 4
#: Characters before a match in which labelers look.
BEFORE = 24

_LOCAL, _ALNUM = "A-Za-z0-9._%+-", "A-Za-z0-9"
#: Loops are possessive and starts are anchored, so that long runs cost no backtracking.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # A shorter run of digits fails the check wherever it starts, and texts can hold very many.
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?<![{_ALNUM}_-])(?=[{_ALNUM}_-]*[0-9])(?=[{_ALNUM}_-]*[A-Za-z])[{_ALNUM}_-]{{20,}}+",
    "number": r"(?<![\p{L}0-9_./-])\+?\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+(?![\p{L}0-9_@])",
}
#: Numbers that other kinds cover (country code, address of a machine) or that are dates.
OTHER_NUMBERS = r"^(\+.*|[0-9]+(\.[0-9]+){3}|[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4})$"
#: What a text must contain for a pattern to be tried.
HINTS = {"email": "@", "phone": "+"}


def _find(text: Column, kind: str) -> Column:
    """Array of (kind, start, end, match) of a pattern's leftmost matches."""
    pattern = F.lit(PATTERNS[kind])
    place = lambda done, i, parts: F.struct(
        F.array_append(done["found"], F.struct(
            F.lit(kind).alias("kind"), (done["at"] + F.length(F.get(parts["gaps"], i))).cast("int").alias("start"),
            (done["at"] + F.length(F.get(parts["gaps"], i)) + F.length(F.get(parts["matches"], i)))
            .cast("int").alias("end"), F.get(parts["matches"], i).alias("match"))).alias("found"),
        (done["at"] + F.length(F.get(parts["gaps"], i)) + F.length(F.get(parts["matches"], i)))
        .cast("int").alias("at"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    located = let(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
                           F.split(text, PATTERNS[kind]).alias("gaps")),
                  lambda parts: F.when(F.size(parts["matches"]) == 0, none).otherwise(F.aggregate(
                      F.sequence(F.lit(0), F.size(parts["matches"]) - 1),
                      F.struct(none.alias("found"), F.lit(0).alias("at")),
                      lambda done, i: place(done, i, parts), lambda done: done["found"])))
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint, located).otherwise(none)


def _luhn(digits: Column) -> Column:
    value = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda a, i: a + F.when(i % 2 == 0, value(i)).otherwise(doubled(i)))
    return total % 10 == 0


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match has its kind's valid form."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .when(kind == "number", match.rlike(r"^(\(?0[0-9]{1,4}[ ()/-]|\([0-9]{2,5}\)|[0-9]{3}[ .-][0-9]{2,3}[ .-][0-9]{4}$)"))
            .otherwise(match.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,}|(sk|pk|ghp|AKIA)[A-Za-z0-9_-]{16,})$")))


def _shape(kind: Column, match: Column) -> Column:
    """Grouping of a number's digits; length and kinds of characters of anything else."""
    has = lambda pattern: match.rlike(pattern).cast("string")
    return F.when(kind.isin("email", "secret"), F.concat_ws(
        " ", F.length(match), has("[a-z]"), has("[A-Z]"), has("[g-zG-Z]"), has("[_-]"))).otherwise(
            F.regexp_replace(match, "[0-9]", "9"))


def candidates(text: Column) -> Column:
    """All matches of all patterns with votes and features, ordered by start and then kind."""
    cues = "|".join(sorted({word for words in CUES.values() for word in words}))

    def vote(m: Column) -> Column:
        lead = F.lower(F.substring(text, F.greatest(m["start"] - BEFORE, F.lit(0)) + 1,
                                   F.least(m["start"], F.lit(BEFORE))))
        return F.struct(
            m["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).cast("int")
            .alias("nth"), m["end"].alias("end"), m["kind"].alias("kind"), _passes(m["kind"], m["match"]).alias("form"),
            lead.rlike(rf"(?<!\p{{L}})({cues})[^\p{{L}}]*$").alias("cue"),
            lead.rlike("""[=:"'<(]\\s*$""").alias("context"),
            F.regexp_extract(lead, r"(\p{L}+)[^\p{L}]*$", 1).alias("word"),
            F.pmod(F.xxhash64(_shape(m["kind"], m["match"])), F.lit(BUCKETS)).cast("int").alias("shape"))
    numbers = F.filter(_find(text, "number"), lambda m: ~m["match"].rlike(OTHER_NUMBERS)
                       & (F.length(F.regexp_replace(m["match"], "[^0-9]", "")) < 14))
    return F.array_sort(F.transform(F.concat(*(_find(text, k) for k in KINDS if k != "number"), numbers), vote))


def estimate(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern (kind, votes, count) is personal data.

    Starts from the majority vote and alternates between each labeler's hit and false
    alarm rates with each kind's share, and the probabilities they imply.
    """
    chance = [0.9 if sum(v) * 2 > len(v) or k in BASE and v[0] else 0.1 for k, v, _ in patterns]
    for _ in range(rounds):
        weight = [[c * n, (1 - c) * n] for c, (_, _, n) in zip(chance, patterns)]
        rates = [[(1 + sum(w[side] for w, (_, v, _) in zip(weight, patterns) if v[k])) / (2 + sum(w[side] for w in weight))
                  for k in range(len(VOTES))] for side in (0, 1)]
        share = {kind: (1 + sum(w[0] for w, p in zip(weight, patterns) if p[0] == kind))
                 / (2 + sum(p[2] for p in patterns if p[0] == kind)) for kind in KINDS}
        odds = [math.log(share[kind] / (1 - share[kind])) + sum(
            math.log(a / b) if x else math.log((1 - a) / (1 - b)) for x, a, b in zip(v, *rates))
            for kind, v, _ in patterns]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return chance


def evidence(sums: list[tuple[str, int, float, int]]) -> dict[str, str]:
    """Per kind a text with one digit for each bucket: its log odds of personal data plus ``LIMIT``.

    ``sums`` holds kind, bucket, summed probability and number of matches.
    """
    levels = {kind: [LIMIT] * BUCKETS for kind in KINDS}
    for kind, bucket, likely, n in sums:
        odds = math.log((likely + 0.5) / (max(0.0, n - likely) + 0.5))
        levels[kind][bucket] = LIMIT + round(max(-LIMIT, min(LIMIT, odds)))
    return {kind: "".join(map(str, own)) for kind, own in levels.items()}


def train(patterns: list[tuple], steps: int = 2000, rate: float = 1.0) -> dict[str, float]:
    """Weights of a logistic classifier, fitted to estimated probabilities.

    A pattern is kind, votes, after a learnt word or not, log odds of the shape, summed probability and count.
    """
    names = ["bias", *KINDS, *VOTES, "learnt", "shape"]
    if not patterns:
        return dict.fromkeys(names, 0.0)
    x = np.array([[1.0, *(kind == k for k in KINDS), *votes, shape / LIMIT] for kind, *votes, shape, _, _ in patterns], float)
    wanted = np.array([likely / n for *_, likely, n in patterns])
    share = np.sqrt([n for *_, n in patterns])
    share /= share.sum()
    weights = np.zeros(len(names))
    for _ in range(steps):
        miss = wanted - 1 / (1 + np.exp(-(x @ weights)))
        weights += rate * (x.T @ (miss * share) - 0.001 * weights)
    return dict(zip(names, weights.tolist()))


def _chance(matches: DataFrame) -> Column:
    """Estimated probability of each row of ``matches`` (kind and votes)."""
    counts = matches.groupBy("kind", *VOTES).count().collect()
    patterns = sorted((r.kind, tuple(int(r[v]) for v in VOTES), r["count"]) for r in counts)
    known = [F.lit(x) for (kind, v, _), c in zip(patterns, estimate(patterns)) for x in (kind + "".join(map(str, v)), c)]
    votes = F.concat("kind", *(F.col(v).cast("int").cast("string") for v in VOTES))
    return F.create_map(*known)[votes] if known else F.lit(0.0)


def learnt_words(matches: DataFrame, chance: Column) -> list[str]:
    """``kind word`` of words that stand before announced personal data in most of their places."""
    announced = F.when(F.col("cue") | F.col("context"), chance).otherwise(0.0)
    words = (matches.where("word != ''").select("kind", "word", announced.alias("likely")).groupBy("kind", "word")
             .agg(F.sum("likely").alias("likely"), F.count("*").alias("n")))
    least = words.groupBy("kind").agg(F.greatest(F.lit(2.5), F.sum("likely") * WORD_SHARE).alias("least"))
    found = words.join(F.broadcast(least), "kind").where("likely >= least AND 2 * likely >= n")
    return sorted(f"{r.kind} {r.word}" for r in found.select("kind", "word").collect())


def personal_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the document's columns, or ``keep``) with base and added spans (kind, start, end).

    The matches with votes and features are written once; all fitting reads that table.
    """
    spark, path = docs.sparkSession, new_run_folder(docs.sparkSession, "personal-data")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    (docs.select(F.struct(*(keep or docs.columns)).alias("row"), candidates(content).alias("found"))
     .write.parquet(path))
    found = spark.read.parquet(path)
    matches = found.select(F.explode("found").alias("m")).select("m.*")
    chance = _chance(matches)
    words = learnt_words(matches, chance)
    learnt = lambda kind, word: F.concat_ws(" ", kind, word).isin(words) if words else F.lit(False)
    matches = matches.withColumn("learnt", learnt(F.col("kind"), F.col("word")))
    matches = matches.withColumn("chance", F.greatest(chance, F.when(F.col("learnt"), AFTER_LEARNT)))

    by_kind = lambda values: F.create_map(*(F.lit(x) for k in KINDS for x in (k, values[k])))
    totals = F.sum("chance").alias("likely"), F.count("*").alias("n")
    levels = by_kind(evidence([tuple(r) for r in matches.groupBy("kind", "shape").agg(*totals).collect()]))
    level = lambda kind, shape: F.substring(levels[kind], shape + 1, F.lit(1)).cast("int") - LIMIT
    seen = matches.withColumn("shape", level(F.col("kind"), F.col("shape"))).groupBy("kind", *VOTES, "learnt", "shape").agg(*totals)
    weights = train(sorted(tuple(r) for r in seen.collect()))
    is_base = lambda m: m["kind"].isin(*BASE) & m["form"]
    vote = lambda m, v: learnt(m["kind"], m["word"]) if v == "learnt" else m[v]
    likely = lambda m: (F.lit(weights["bias"]) + by_kind(weights)[m["kind"]]
                        + sum(F.when(vote(m, v), weights[v]).otherwise(0.0) for v in (*VOTES, "learnt"))
                        + level(m["kind"], m["shape"]) * (weights["shape"] / LIMIT)) > 0
    plain = lambda ms: F.transform(ms, lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.select("row", plain(F.filter("found", is_base)).alias("base"),
                        plain(F.filter("found", lambda m: is_base(m) | likely(m))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are joined."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    step = lambda done, m: F.when(m["start"] < done["at"], F.struct(
        done["parts"].alias("parts"), F.greatest(done["at"], m["end"]).alias("at"))).otherwise(F.struct(
            F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, m["start"] - done["at"]),
                                            F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]")))).alias("parts"),
            m["end"].alias("at")))
    whole = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, whole)).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and places of the base kinds, and all spans."""
    found = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, BASE),
                        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
