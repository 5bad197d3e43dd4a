"""Replacement of personal data by consistent, format-preserving surrogates.

Everything here is a DataFrame expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.llm.common import materialise, prepare, read_corpus

#: Forms of address; those of a profession may follow another one and don't tell the gender.
ADDRESS = {"man": "Mr|Mister|Sir|Herrn?|Monsieur|г-н|господин", "woman": "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|г-жа|госпожа",
           "person": "Dr|Doctor|Prof|Professor|д-р|проф"}
# Repeated groups are possessive ("*+", "++") or bounded: Java's matcher calls itself for each round of others,
# so a long text would overflow its stack.
TITLES = {who: rf"(?:{forms})\.?[\s\u00A0](?:(?:{ADDRESS['person']})\.?[\s\u00A0])*+" for who, forms in ADDRESS.items()}
#: Capitalised words that end a name rather than belong to it.
NO_NAME = (f"(?!(?:{'|'.join(ADDRESS.values())}|The|An?|And|But|Or|He|She|It|They|We|You|His|Her|This|That|In|On|At|Is|Was|Has"
           r"|Der|Die|Das|Und|Er|Sie|Le|Les|Et|Il|Elle|Он|Она|И|В)(?![\p{L}\p{M}'’-]))")
#: One word of a name, such as O'Brien, without a possessive ending.
WORD = NO_NAME + r"\p{Lu}(?:(?!['’]s(?!\p{L}))(?:['’]|-(?=\p{Ll}))?[\p{L}\p{M}])++"
INITIAL = r"\p{Lu}\."
PARTICLES = r"(?:(?:van|von|vom|zu|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|bin|ibn|al|el|y)[ \u00A0])*+"
NAME_PART = f"{WORD}|{INITIAL}"
_PART = rf"{PARTICLES}(?:{INITIAL}[ \u00A0]?)*+{WORD}(?:-{WORD})*+"
NAME = rf"{_PART}(?:[ \u00A0]{_PART})*+"
SECRET = r"AKIA[A-Z0-9]{16}|(?=[A-Fa-f]*[0-9])[A-Fa-f0-9]{32,64}"
ASSIGNED = r"(?i:passw(?:or)?d=)"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: What each kind of entity looks like on its own, as Java patterns, in the order of trial.
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "password": ASSIGNED + r"[^\s\"']+",
    "secret": r"(?<![A-Za-z0-9])(?:" + SECRET + r")(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])(?:" + OCTET + r"\.){3}" + OCTET + r"(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?:\+[0-9]{1,3}\W{1,6})?(?:\([0-9]{3}\)\W{1,6}|(?<![0-9])[0-9]{3}\W{1,4})[0-9]{3}[ .-][0-9]{4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?![0-9])",
    "man": r"(?<!\p{L})" + TITLES["man"] + NAME,
    "woman": r"(?<!\p{L})" + TITLES["woman"] + NAME,
    "person": r"(?<!\p{L})" + TITLES["person"] + NAME,
}
ANY = "|".join(KINDS.values())
#: Forms of address without their ending; a text without them, digits, "@" and "=" has no entity.
FORMS = tuple("|".join(ADDRESS.values()).replace("Herrn?", "Herr").split("|"))
#: What stands before the entity itself and is kept.
LEAD = f"^(?:{'|'.join((ASSIGNED, *TITLES.values()))})"

#: Sixteen given names per gender and script; family names are made of syllables.
GIVEN = {
    ("man", False): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noah Oscar Paul",
    ("woman", False): "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karla Laura Maria Nina Olga Paula",
    ("person", False): "Alex Bobbie Charlie Dana Eden Frankie Gale Harper Indigo Jamie Kim Lou Mika Noel Ollie Pat",
    ("man", True): "Адам Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Марк Никита Олег Павел Роман Семён",
    ("woman", True): "Анна Белла Вера Галина Дарья Ева Зоя Инна Клара Лидия Мария Нина Ольга Полина Рита Софья",
    ("person", True): "Айли Бари Вали Гали Дани Ели Зари Ири Кали Лори Мики Нори Оли Пати Рони Сими",
}
SYLLABLES = {False: "ba de fi go hu ka le mi no pu ra se ti vo wu za",
             True: "ба де фи го ху ка ле ми но пу ра се ти во зу ша"}


def kind_of(hit: Column) -> Column:
    """Which kind of entity a hit is."""
    kind = F.when(F.lit(False), "")
    for name, pattern in KINDS.items():
        kind = kind.when(hit.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("other")


def normalised(entity: Column, kind: Column) -> Column:
    """What two spellings of one entity share: digits of numbers, lower case of addresses."""
    return (F.when(kind.isin("card", "ssn", "phone"), F.regexp_replace(entity, "[^0-9+]", ""))
            .when(kind == "iban", F.regexp_replace(entity, " ", ""))
            .when(kind == "email", F.lower(entity)).otherwise(entity))


def _digest(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)
    # The first digit of a given name's digest follows from its initial, so "J." and "John" agree.
    initial = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("initial"), F.substring(value, 1, 1)), 256)
    return F.when(kind.isin(*ADDRESS), F.concat(F.substring(initial, 1, 1), F.substring(digest, 2, 63))).otherwise(digest)


def _number(digest: Column, at: int, width: int = 2) -> Column:
    return F.conv(F.substring(digest, at, width), 16, 10).cast("int")


def _reshaped(hit: Column, digest: Column, keep: int | Column = 0) -> Column:
    """``hit`` with new digits and letters of the same kind, by their order; ``keep`` first ones stay."""
    letters = F.translate(digest, "0123456789", "ghkmnprstv")
    digits = F.translate(digest, "abcdef", "234567")
    lower = F.lower(hit)

    def swap(char: Column, at: Column) -> Column:
        # Only letters and digits count, so spacing does not change the result.
        order = F.length(F.regexp_replace(F.substr(lower, F.lit(1), at + 1), "[^a-z0-9]", ""))
        place = (order - 1) % 64 + 1
        letter = F.substr(letters, place, F.lit(1))
        return (F.when(order <= keep, char)
                .when(char.rlike("[0-9]"), F.substr(digits, place, F.lit(1)))
                .when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(char))

    return F.array_join(F.transform(F.split(hit, ""), swap), "")


def _name(word: Column, digest: Column, kind: Column, attempt: Column) -> Column:
    """A given name of the same gender and script, an initial or a family name for one word of a name."""
    def made(cyrillic: bool) -> Column:
        pick = lambda words, at: F.element_at(F.split(F.lit(words), " "), _number(digest, at, 1) + 1)
        syllables = F.array(*(pick(SYLLABLES[cyrillic], i) for i in range(2, 12)))
        some = lambda n: F.array_join(F.slice(syllables, 1, F.least(n, F.lit(10))), "")
        given = F.when(kind == "man", pick(GIVEN["man", cyrillic], 1)).when(kind == "woman", pick(GIVEN["woman", cyrillic], 1))
        given = given.otherwise(pick(GIVEN["person", cyrillic], 1))
        # There are more given names than listed ones, so all but one owner get a longer form.
        return (F.when(kind == "family", F.initcap(some(attempt + 5)))
                .when(word.endswith("."), F.concat(F.substring(given, 1, 1), F.lit(".")))
                .when(attempt > 0, F.concat(given, some(attempt + 2))).otherwise(given))

    return F.when(word.rlike("[\\u0400-\\u04FF]"), made(True)).otherwise(made(False))


def surrogate(entity: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """The replacement of an entity. It follows from the normalised value's digest, so all spellings agree."""
    address = F.concat(_reshaped(F.substring_index(entity, "@", 1), digest), F.lit("@"), F.substring(digest, 50, 8),
                       F.lit(".example.org"))
    octets = F.concat_ws(".", *((_number(digest, at) % (223 if at == 1 else 256) + int(at == 1)).cast("string")
                                for at in (1, 3, 5, 7)))
    longer = F.when(kind == "password", attempt).otherwise(0)
    secret = F.substr(F.repeat(digest, F.floor(F.length(entity) / 64).cast("int") + 2), F.lit(1),
                      F.length(entity) + longer)
    return (F.when(kind == "email", address).when(kind == "ip", octets)
            .when(kind.isin("secret", "password"),
                  F.when(entity.startswith("AKIA"), _reshaped(entity, digest, 4)).otherwise(secret))
            .when(kind.isin(*ADDRESS, "family"), _name(entity, digest, kind, attempt))
            .when(kind == "phone", _reshaped(entity, digest, F.when(entity.startswith("+"), 1).otherwise(0)))
            .otherwise(_reshaped(entity, digest, 2)))


def _all(text: Column, pattern: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _with_hits(docs: DataFrame) -> DataFrame:
    """Add ``entity_names``, ``entity_pattern`` and ``entity_hits`` to every text.

    The names are the words of all names after a form of address, each with its kind:
    a given name's gender or ``family``. The pattern finds these words anywhere in the
    text besides all other entities.
    """
    text, none = F.col("text"), F.array()
    addressed = F.lit(False)
    for form in FORMS:
        addressed = addressed | text.contains(form)

    def words(hit: Column) -> Column:
        name = _entity(hit)
        family = F.regexp_extract(name, r"[^ \u00A0]+$", 0)
        given = F.substr(name, F.lit(1), F.length(name) - F.length(family))
        who = F.when(hit.rlike(f"^{TITLES['man']}"), "man").when(hit.rlike(f"^{TITLES['woman']}"), "woman").otherwise("person")
        named = lambda part, kind: F.transform(_all(part, WORD), lambda x: F.struct(x.alias("word"), kind.alias("kind")))
        return F.concat(named(given, who), named(family, F.lit("family")))

    titled = "|".join(KINDS[who] for who in ADDRESS)
    names = F.array_distinct(F.flatten(F.transform(_all(text, titled), words)))
    docs = docs.withColumn("entity_names", F.when(addressed, names).otherwise(none.cast("array<struct<word:string,kind:string>>")))
    known = F.concat(F.lit("(?:"), F.array_join(F.array_distinct("entity_names.word"), "|"), F.lit(r")(?![\p{L}\p{M}])"))
    initials = F.lit(rf"(?:{INITIAL}[ \u00A0]?)*+")
    mention = F.concat(F.lit(rf"|(?<![\p{{L}}\p{{M}}])"), initials, known, F.lit(rf"(?:(?:-|[ \u00A0]{PARTICLES})"), initials, known,
                       F.lit(")*+"))
    docs = docs.withColumn("entity_pattern", F.when(F.size("entity_names") > 0, F.concat(F.lit(ANY), mention)).otherwise(ANY))
    hint = text.rlike("[0-9@=]") | (F.size("entity_names") > 0)
    return docs.withColumn("entity_hits", F.when(hint, F.regexp_extract_all(text, F.col("entity_pattern"), F.lit(0)))
                           .otherwise(none.cast("array<string>")))


def _parts(entity: Column, kind: Column) -> Column:
    """What gets a surrogate of its own: the words and initials of a name, or the whole of another entity, with its kind."""
    def kind_of_word(word: Column) -> Column:
        # A word that is a given name anywhere in the text is one everywhere, of the gender that a form of address tells.
        kinds = F.transform(F.filter("entity_names", lambda x: x.word == word), lambda x: x.kind)
        best = F.lit("family")
        for who in ("person", "woman", "man"):
            best = F.when(F.array_contains(kinds, who), who).otherwise(best)
        return F.when(word.endswith("."), "person").otherwise(best)

    name = F.transform(_all(entity, NAME_PART), lambda x: F.struct(kind_of_word(x).alias("kind"), x.alias("entity"), x.alias("value")))
    whole = F.array(F.struct(kind.alias("kind"), entity.alias("entity"), normalised(entity, kind).alias("value")))
    return F.when(kind.isin(*ADDRESS, "other"), name).otherwise(whole)


def _split_hits() -> Column:
    """Every hit with what is kept before it, its ``entity``, whether it ``is_name``, and its ``parts``."""
    hits = F.transform("entity_hits", lambda x: F.struct(x.alias("hit"), kind_of(x).alias("kind"), _entity(x).alias("entity")))
    return F.transform(hits, lambda x: F.struct(
        F.regexp_extract(x.hit, LEAD, 0).alias("lead"), x.entity.alias("entity"),
        x.kind.isin(*ADDRESS, "other").alias("is_name"), _parts(x.entity, x.kind).alias("parts")))


def _entity(hit: Column) -> Column:
    return F.regexp_replace(hit, LEAD, "")


def resolve_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Give every distinct ``kind`` and ``value`` the ``attempt`` whose surrogate is its own.

    Entities whose surrogate another one has too, or which occurs as a real value, try
    again with the next attempt until none is left.
    """
    known = materialise(entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0)), "entities")
    while True:
        kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
        made = (known.withColumn("digest", _digest(key, kind, value, attempt))
                .withColumn("made", surrogate(value, kind, F.col("digest"), attempt))
                .withColumn("made", normalised(F.col("made"), kind)))
        shared = made.groupBy("kind", "made").agg(F.count("*").alias("owners"), F.min("value").alias("owner"))
        real = known.select("kind", F.col("value").alias("made"), F.lit(True).alias("real"))
        again = materialise(shared.join(real, ["kind", "made"], "left").filter("owners > 1 OR real"), "collisions")
        if again.isEmpty():
            return known
        moved = (F.col("real") | (F.col("owner") != F.col("value")))
        known = materialise(made.join(again, ["kind", "made"], "left")
                            .select("kind", "value", (F.col("attempt") + F.coalesce(moved, F.lit(False)).cast("int"))
                                    .alias("attempt")), "entities")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and ``n_entities`` replaced.

    Addresses, passwords, access keys, account, card, phone and identity numbers, IP
    addresses and names after a form of address are recognised. The same entity gets the
    same surrogate in every document, different entities get different ones, and none is
    a real value of the corpus; format, script and gender stay. Another ``key`` gives
    other surrogates.

    Given and family names have surrogates of their own, so long and short forms of a name
    agree. Words of a name found after a form of address are replaced in the whole text,
    also where they stand alone or are ordinary words with a capital letter.

    Null texts stay null with 0 entities, texts without entities stay as they are,
    and repeated rows get equal results. Columns named
    ``n_entities``, ``entity_hits``, ``entity_names``, ``entity_pattern``, ``entity_doc``, ``entity_tag`` or
    ``entity_attempts`` are replaced. Host names have 127 parts at most, as the domain name system allows.

    Surrogates are keyed hashes, computed where the text is. Only the few entities whose
    first surrogate collides are looked up, through their documents.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("n_entities", "entity_hits", "entity_names", "entity_pattern", "entity_doc", "entity_tag", "entity_attempts")
    columns = docs.columns
    # Looking for entities is most of the work, so the texts are kept with what was found in them.
    docs = materialise(_with_hits(docs), "hits")
    found = (docs.filter(F.size("entity_hits") > 0)
             .select("doc_id", F.xxhash64("text").alias("tag"), F.explode(F.flatten(F.transform(_split_hits(), lambda x: x.parts)))
                     .alias("part"))
             .select("doc_id", "tag", "part.kind", "part.value").filter("kind <> 'person' OR value NOT LIKE '_.'"))
    found = materialise(found, "found")
    retried = resolve_collisions(found, key).filter("attempt > 0")
    name = F.concat_ws("\n", "kind", "value")
    attempts = (found.distinct().join(retried, ["kind", "value"]).groupBy("doc_id", "tag")
                .agg(F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("entity_attempts")))
    attempts = materialise(attempts.select(F.col("doc_id").alias("entity_doc"), F.col("tag").alias("entity_tag"),
                                           "entity_attempts"), "attempts")

    def attempt_of(x: Column) -> Column:
        return F.coalesce(F.element_at("entity_attempts", F.concat_ws("\n", x.kind, x.value)), F.lit(0))

    def replaced(x: Column) -> Column:
        # One array after the other, so that each value is computed once per part.
        parts = F.transform(x.parts, lambda p: p.withField("attempt", attempt_of(p)))
        parts = F.transform(parts, lambda p: p.withField("digest", _digest(key, p.kind, p.value, p.attempt)))
        parts = F.transform(parts, lambda p: surrogate(p.entity, p.kind, p.digest, p.attempt))
        name = F.zip_with(F.split(x.entity, NAME_PART, -1), parts, lambda gap, part: F.concat(gap, F.coalesce(part, F.lit(""))))
        return F.concat(x.lead, F.when(x.is_name, F.array_join(name, "")).otherwise(F.element_at(parts, 1)))

    text = F.col("text")
    new = F.when(F.size("entity_hits") > 0, F.array_join(
        F.zip_with(F.split(text, F.col("entity_pattern"), -1), F.transform(_split_hits(), replaced),
                   lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit("")))), ""))
    same = F.col("doc_id").eqNullSafe(F.col("entity_doc")) & (F.xxhash64("text") == F.col("entity_tag"))
    return (docs.join(attempts, same, "left")
            .select(*(F.coalesce(new, text).alias("text") if c == "text" else F.col(c) for c in columns),
                    F.size("entity_hits").alias("n_entities")))


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """The whole ``documents`` table with surrogates for personal data."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)
