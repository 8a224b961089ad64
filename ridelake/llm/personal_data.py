"""Personal data in texts, replaced by keyed surrogates of the same type and format.

One pattern finds e-mail addresses, secrets, account numbers, IP addresses, phone and card numbers
and names after a title. Each becomes a surrogate drawn from a keyed digest of its canonical form,
so one person's number reads the same in every document and every format, and nobody without the
key can undo it. Surrogates keep the length, punctuation and letter case of numbers and codes,
the gender of a title and the script of a name.

Two things must not get one surrogate, and no surrogate may be another's real value. All distinct
values of the corpus are checked; those that clash draw again until none do. Where the corpus holds
over a quarter of all numbers of a length, or of all IP addresses, too few are free for that. A keyed
permutation then swaps these values among themselves: surrogates stay distinct, but may be
another's real value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shared import documents, matching, stored

#: Titles by script and gender.
TITLES = {
    ("latin", "female"): ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme"],
    ("latin", "male"): ["Mr", "Herr", "Señor", "Sr", "Monsieur"],
    ("cyrillic", "female"): ["госпожа", "Госпожа"],
    ("cyrillic", "male"): ["господин", "Господин"],
}
#: First names by script and gender.
FIRST_NAMES = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Helen", "Julia", "Laura", "Maria", "Nina", "Paula", "Sara", "Teresa", "Vera"],
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Jonas", "Martin", "Oscar", "Paul", "Victor"],
    ("cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
}
#: Syllables that surnames are built from, by script.
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hel", "kan", "lin", "mor", "nel", "por", "ras", "sel", "tam", "ver", "wil", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зор", "кал", "лам", "мир", "нов", "рам", "сол", "тан", "фил", "хар", "шан", "ясн"],
}

#: Titles as above and in capitals.
_TITLES = {of: list(dict.fromkeys([*titles, *(t.upper() for t in titles)])) for of, titles in TITLES.items()}
_TITLE = "|".join(title for titles in _TITLES.values() for title in titles)
_HEXADECIMAL = "[0-9a-fA-F]{32,}"
#: Kinds in the order in which they are tried at each place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": rf"\b(?:{_HEXADECIMAL}|AKIA[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36,}}|sk-[0-9A-Za-z_-]{{20,}})\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "number": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d{2}-\d{4}|\d(?:[ -]?\d){12,18})(?!\w)"
    r"|(?<![\w+])\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    # "MS Word" names no person.
    "name": rf"\b(?!MS \p{{Lu}}\p{{Ll}})(?:{_TITLE})\b\.? \p{{Lu}}[\p{{Lu}}\p{{Ll}}]+(?:[ -]\p{{Lu}}[\p{{Lu}}\p{{Ll}}]+)?",
}
PATTERN = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Cheap to look for; texts without it hold nothing that the pattern finds.
_HINT = f"[@0-9]|[a-fA-F]{{32}}|AKIA|gh[pousr]_|sk-|[{''.join(sorted({t[0] for t in _TITLE.split('|')}))}](?:{'|'.join(t[1:] for t in _TITLE.split('|'))})"

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _kind(value: Column) -> Column:
    """The kind of a found value, told by its characters alone."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(rf"^(?:{_TITLE})\b"), "name")
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
        .when(value.rlike(rf"^{_HEXADECIMAL}$|^AKIA|^gh[pousr]_|^sk-"), "secret")
        .when(value.rlike(r"^[A-Z]{2}\d\d"), "account")
        .otherwise("number")
    )


def _canonical(value: Column, kind: Column) -> Column:
    """What formats of one value share: digits of a number, a name without its title and capitals, lower-case addresses and hexadecimal keys."""
    return (
        F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
        .when(kind == "name", F.concat(_gender(value), F.lit(" "), F.initcap(F.regexp_replace(value, rf"^(?:{_TITLE})\.? ", ""))))
        .when((kind == "email") | value.rlike(f"^{_HEXADECIMAL}$"), F.lower(value))
        .when(kind == "account", F.regexp_replace(value, " ", ""))
        .otherwise(value)
    )


def _gender(name: Column) -> Column:
    """``script gender`` of a name's title."""
    found = F.lit("latin male")
    for (script, gender), titles in _TITLES.items():
        found = F.when(name.rlike(rf"^(?:{'|'.join(titles)})\b"), f"{script} {gender}").otherwise(found)
    return found


def _pick(options: list[str], digest: Column, at: Column | int) -> Column:
    """One of up to 256 options, by two hexadecimal digits of a digest."""
    number = F.conv(F.substring(digest, at, 2) if isinstance(at, int) else digest.substr(at, F.lit(2)), 16, 10).cast("int")
    return F.get(F.lit(options), number % len(options))


def _disguised(value: Column, digest: Column, kept: int = 0) -> Column:
    """Each letter and digit after the first ``kept`` characters as another of its class."""

    def changed(c: Column, i: Column) -> Column:
        number = F.conv(digest.substr(i * 2 % 62 + 1, F.lit(2)), 16, 10).cast("int")
        new = c
        for letters in (_UPPER, _LOWER, _DIGITS):
            is_one = (c >= letters[0]) & (c <= letters[-1])
            new = F.when(is_one, F.substring(F.lit(letters), number % len(letters) + 1, 1)).otherwise(new)
        return F.when(i < kept, c).otherwise(new)

    return F.array_join(F.transform(F.split(value, ""), changed), "")


def _surname(syllables: list[str], digest: Column, n: Column) -> Column:
    parts = F.transform(F.sequence(F.lit(1), n), lambda i: _pick(syllables, digest, i * 2 % 60 + 3))
    return F.initcap(F.array_join(parts, ""))


def keyed_digest(canonical: Column, kind: Column, attempt: Column, key: str) -> Column:
    """What a surrogate is drawn from: 64 hexadecimal digits. Each attempt draws anew."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, canonical, attempt), 256)
    return F.sha2(F.concat_ws("\x1f", F.lit(key), inner), 256)


#: Marks values that a permutation swaps instead of a draw.
PERMUTED = -1
#: Rounds in which each half of a value is shifted by a keyed digest of the other.
ROUNDS = 4


def _swapped(halves: list[Column], sizes: list[Column], key: str) -> list[Column]:
    """Two numbers under ``sizes``, permuted among all such pairs: each step can be undone, so none meet."""
    halves = list(halves)
    for step in range(ROUNDS):
        to = step % 2
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(step), *(s.cast("string") for s in sizes), halves[1 - to].cast("string")), 256)
        halves[to] = (halves[to] + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")) % sizes[to]
    return halves


def permuted(canonical: Column, kind: Column, key: str) -> Column:
    """Another number of the same length and first digit, or another IP address; different for each value."""
    rest = F.length(canonical) - 1
    left = F.floor(rest / 2).cast("int")
    lengths = [left, (rest - left).cast("int")]
    parts = [F.concat(F.lit("0"), canonical.substr(F.lit(2), left)), canonical.substr(left + 2, lengths[1])]
    sizes = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in lengths]
    # The first digit belongs to the key, as numbers are swapped with those that share it.
    tens = _swapped([p.try_cast("long") for p in parts], sizes, key)
    number = F.concat(F.substring(canonical, 1, 1), *(F.when(n > 0, F.lpad(t.cast("string"), n, "0")).otherwise("") for t, n in zip(tens, lengths, strict=True)))
    octets = [F.get(F.split(canonical, r"\."), F.lit(i)).try_cast("long") for i in range(4)]
    pairs = _swapped([octets[0] * 256 + octets[1], octets[2] * 256 + octets[3]], [F.lit(65536).cast("long")] * 2, key)
    ip = F.concat_ws(".", *(part.cast("string") for pair in pairs for part in (F.floor(pair / 256), pair % 256)))
    return F.when(kind == "ip", ip).otherwise(number)


def _crowded(values: DataFrame) -> DataFrame:
    """``values`` with ``crowded``: over a quarter of all values of this form occur."""
    form = F.when(F.col("kind") == "number", F.concat(F.length("canonical").cast("string"), F.lit(" "), F.substring("canonical", 1, 1)))
    form = form.when(F.col("kind") == "ip", "ip").otherwise("")
    most = F.when(F.col("form") == "ip", F.lit(2.0**32)).when(F.col("form") != "", F.pow(F.lit(10.0), F.split("form", " ")[0].try_cast("int") - 1))
    formed = values.withColumn("form", form)
    full = formed.where("form != ''").groupBy("form").agg(F.count(F.lit(1)).alias("n")).where(4 * F.col("n") > most).select("form", F.lit(True).alias("full"))
    return formed.join(full, "form", "left").select("kind", "canonical", F.coalesce("full", F.lit(False)).alias("crowded"))


def surrogate(canonical: Column, kind: Column, attempt: Column, digest: Column) -> Column:
    """The surrogate's canonical form. Names and addresses grow with each attempt, so free ones never run out."""
    octets = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10) for i in range(4)]
    hexadecimal = canonical.rlike("^[0-9a-f]+$")
    name = F.lit(None).cast("string")
    for (script, gender), first_names in FIRST_NAMES.items():
        surname = _surname(SYLLABLES[script], digest, 3 + attempt)
        has_first = canonical.rlike(r"^\w+ \w+ .*[ -]")
        given = F.when(has_first, F.concat(_pick(first_names, digest, 1), F.lit(" "))).otherwise("")
        label = f"{script} {gender} "
        name = F.when(canonical.startswith(label), F.concat(F.lit(label), given, surname)).otherwise(name)
    return (
        F.when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "name", name)
        .when(kind == "email", F.concat(_disguised(F.substring_index(canonical, "@", 1), digest), F.substring(digest, 40, 6 + attempt), F.lit("@example.org")))
        .when((kind == "secret") & hexadecimal, F.substring(F.repeat(digest, F.ceil(F.length(canonical) / 64).cast("int")), F.lit(1), F.length(canonical)))
        # A country code, the issuer of a card and the prefix of a key tell the type.
        .when(kind == "number", _disguised(canonical, digest, 1))
        .when(kind == "account", _disguised(canonical, digest, 2))
        .otherwise(_disguised(canonical, digest, 4))
    )


def _with_field(name: str, step: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda v: v.withField(name, step(v))


def _in_format(value: Column, kind: Column, new: Column) -> Column:
    """A canonical surrogate written as the found value was."""
    is_filled = F.when(kind == "number", r"\d").otherwise(r"[0-9A-Z]")
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    filled = F.aggregate(
        F.split(value, ""),
        start,
        lambda s, c: F.when(
            F.regexp_like(c, is_filled), F.struct(F.concat(s["out"], new.substr(s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: s["out"],
    )
    name = F.regexp_replace(new, r"^\w+ \w+ ", "")
    in_capitals = value.rlike(rf"^(?:{_TITLE})\.? \P{{Ll}}+$")
    titled = F.concat(F.regexp_extract(value, rf"^(?:{_TITLE})\.? ", 0), F.when(in_capitals, F.upper(name)).otherwise(name))
    return (
        F.when(kind.isin("number", "account"), filled)
        .when(kind == "name", titled)
        .when((kind == "secret") & value.rlike("^[0-9A-F]*[A-F][0-9A-F]*$"), F.upper(new))
        .otherwise(new)
    )


def _settled(values: DataFrame, key: str) -> DataFrame:
    """``kind, canonical, attempt`` of all values that clashed and drew again.

    Of values with one surrogate, the one that settled first keeps it. A surrogate that equals a
    real value is given up by all. A draw clashes at most every other time, as crowded forms take no
    part: their values are ``PERMUTED``.
    """
    divided = stored(_crowded(values), "divided-values")
    values = divided.where("not crowded").drop("crowded")
    swapped = divided.where("crowded").select("kind", "canonical", F.lit(PERMUTED).alias("attempt"))

    def drawn(values: DataFrame) -> DataFrame:
        of = [F.col(c) for c in ("canonical", "kind", "attempt")]
        new = values.withColumn("digest", keyed_digest(*of, key)).withColumn("new", surrogate(*of, F.col("digest")))
        return stored(new.drop("digest"), "surrogates")

    state = drawn(values.withColumn("attempt", F.lit(0)))
    while True:
        owners = (
            state.groupBy(F.struct("kind", "new").alias("same"))
            .agg(F.min(F.struct("attempt", "canonical")).alias("owner"), F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select("same.kind", "same.new", F.col("owner.canonical").alias("owner"))
        )
        taken = state.join(owners, ["kind", "new"]).where("canonical != owner").select("kind", "canonical")
        real = state.join(values.withColumnRenamed("canonical", "new"), ["kind", "new"], "left_semi").select("kind", "canonical")
        clashing = stored(taken.unionByName(real).distinct(), "clashing-surrogates")
        if clashing.isEmpty():
            return state.where("attempt > 0").select("kind", "canonical", "attempt").unionByName(swapped)
        again = matching(state, clashing.withColumn("again", F.lit(1)), ["kind", "canonical"], "left")
        again = again.select("kind", "canonical", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
        state = drawn(again)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of places.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are. NULL stays NULL, texts
    without personal data stay as they are, both with ``n_replaced`` 0. Equal values get equal
    surrogates in all rows, repeated ones included; different values never do.
    """
    found = F.when(F.col("text").rlike(_HINT), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    found = F.coalesce(found, F.array().cast("array<string>"))
    single = docs.select("doc_id", F.xxhash64("text").alias("_text_key"), F.explode(F.array_distinct(found)).alias("value"))
    single = single.withColumn("kind", _kind(F.col("value"))).withColumn("canonical", _canonical(F.col("value"), F.col("kind")))
    keyed = stored(single.drop("value"), "found-values")
    retried = stored(_settled(stored(keyed.select("kind", "canonical").distinct(), "values"), key), "retried")

    rows = docs.withColumn("_found", found)
    attempts = F.lit(None).cast("map<string,int>")
    if not retried.isEmpty():
        per_row = (
            matching(keyed, retried, ["kind", "canonical"], "inner")
            .groupBy("doc_id", "_text_key")
            .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(" ", "kind", "canonical"), "attempt"))).alias("_attempts"))
        )
        rows = matching(rows.withColumn("_text_key", F.xxhash64("text")), stored(per_row, "attempts"), ["doc_id", "_text_key"], "left")
        attempts = F.col("_attempts")

    def attempt(value: Column) -> Column:
        return F.coalesce(F.element_at(attempts, F.concat_ws(" ", value["kind"], value["canonical"])), F.lit(0))

    # One step after the other over the found values: each step's result is worked out once.
    new = F.transform("_found", lambda v: F.struct(v.alias("value"), _kind(v).alias("kind")))
    for name, step in {
        "canonical": lambda v: _canonical(v["value"], v["kind"]),
        "attempt": attempt,
        "digest": lambda v: keyed_digest(v["canonical"], v["kind"], v["attempt"], key),
        "new": lambda v: F.when(v["attempt"] == PERMUTED, permuted(v["canonical"], v["kind"], key)).otherwise(
            surrogate(v["canonical"], v["kind"], v["attempt"], v["digest"])
        ),
    }.items():
        new = F.transform(new, _with_field(name, step))
    new = F.transform(new, lambda v: _in_format(v["value"], v["kind"], v["new"]))
    around = F.split("text", PATTERN, -1)
    text = F.array_join(F.flatten(F.zip_with(around, F.concat(new, F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    changed = F.when(F.size("_found") > 0, text).otherwise(F.col("text"))
    return rows.select(*(changed.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_replaced"), F.size("_found").alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates for personal data. Set ``key`` to a secret of your own."""
    return replace_personal_data(documents(spark, data_dir).select("doc_id", "text"), key)
