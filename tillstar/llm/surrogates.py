"""Replacing personal data in texts by surrogates of the same kind.

Found are e-mail and IP addresses, telephone, payment card, account and social
security numbers, access keys and other secrets, and names after a form of
address. A surrogate depends on a secret key and on the entity alone, so an
entity is replaced alike wherever it occurs, however it is written: numbers
count without what separates their digits, addresses and names in lower case,
names with any form of address of one gender. It keeps the format: digits stay
digits, letters stay letters of their case, and all else stays in place; names
come from a list of the same gender and script.

Two entities may get one surrogate, or a surrogate may be an entity that the
corpus holds. Such surrogates are drawn again, with another number of the draw,
until there are none. Names get longer with each draw, and numbers after several,
so that surrogates do not run out. The expressions are Spark's own throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import checkpoint_root, new_run_id, shared_path

#: Given names by script and gender, for surrogates.
NAMES = {
    "latin_f": ["Anna", "Clara", "Elena", "Emma", "Helen", "Ines", "Julia", "Laura", "Lucia", "Maria", "Marta", "Nina", "Olivia", "Paula", "Rosa", "Sofia"],
    "latin_m": ["Adam", "Bruno", "Carlos", "David", "Erik", "Felix", "Hugo", "Jonas", "Leo", "Lukas", "Marco", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    "cyrillic_f": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    "cyrillic_m": ["Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]

#: From this draw on, numbers get more digits: by then their own format has too few free ones.
LONGER_FROM = 8

_TITLE = rf"(?<!\p{{L}})(?:{'|'.join(FEMALE + MALE)})(?!\p{{L}})"
_LETTERS = r"[\p{L}\p{M}]"
#: O'Brien and Smith-Jones are one word, the end of "Smith's" is not part of the name.
_NAME = rf"(?=\p{{Lu}}['’]?{_LETTERS})\p{{Lu}}{_LETTERS}*+(?:['’-](?!(?:[sSdD]|ll|re|ve)(?!\p{{L}})){_LETTERS}++)*+"
#: Initials, degrees and particles, which stand before a name.
_BEFORE = (r"(?:\p{Lu}\. ?|(?:Dr|Prof)\. ?|(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|do|dos|das|du|la|le|las|los|el|al|bin|ibn|ter|ten|af|av) "
           r"|(?:d|l)['’])*+")
_GAP = r"[ \u00A0./()-]"

#: What entities look like, the most specific kinds first.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]*[A-Za-z0-9]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})\b",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    # With a country code, up to 15 digits in groups of any size; ten after +1.
    "phone": (rf"\+1{_GAP}{{0,2}}[0-9]{{3}}{_GAP}{{0,2}}[0-9]{{3}}{_GAP}?[0-9]{{4}}(?![0-9])"
              rf"|(?:\+|(?<![0-9.,])00)[1-9](?:{_GAP}{{0,3}}[0-9]){{6,14}}(?![0-9])"),
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9-])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9-])",
    # Without one: an area code in brackets, three groups of digits, or a leading zero. Dates are none of these.
    "local_phone": (rf"(?<![0-9])\((?:[0-9]{{3}}|0[0-9]{{1,4}})\){_GAP}?[0-9]{{2,4}}(?:[ .-]?[0-9]{{2,4}}){{1,3}}(?![0-9])"
                    r"|(?<![0-9.,-])(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"
                    r"|(?<![0-9.,:/-])(?!0[0-9][./-][0-9]{2}[./-](?:1[89]|20)[0-9]{2}(?![0-9]))0[1-9](?:[ \u00A0./-]?[0-9]){7,9}(?![0-9:])"),
    "name": rf"{_TITLE}\.? {_BEFORE}{_NAME}(?: {_BEFORE}{_NAME})*+",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every entity holds one of these; most texts have none and are passed over by this cheap test.
HINT = rf"@|[0-9]{{2}}|[0-9]\.[0-9]|\+[0-9]|AKIA|gh[pousr]_|[0-9a-f]{{32}}|{_TITLE}"


#: A number with a country code; the code is kept.
_COUNTRY = r"^((?:\+|00)(?:[17]|[2-9][0-9]))"
_FORM_OF_ADDRESS = rf"^(?:{'|'.join(FEMALE + MALE)})\.? "


def _gender(entity: Column) -> Column:
    return F.when(entity.rlike(rf"^(?:{'|'.join(FEMALE)})\.? "), "_f").otherwise("_m")


def identity(entity: Column) -> Column:
    """What all spellings of one entity share."""
    joined = F.regexp_replace(entity, "[^0-9A-Za-z]", "")
    return (F.when(entity.contains("@"), F.lower(entity))
            .when(entity.rlike(_FORM_OF_ADDRESS), F.concat(_gender(entity), F.lit(" "), F.lower(F.regexp_replace(entity, _FORM_OF_ADDRESS, ""))))
            .when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), entity)
            .when(entity.rlike(_COUNTRY), F.concat(F.lit("+"), F.regexp_replace(joined, "^00", ""))).otherwise(joined))


def _digest(entity: Column, key: str, draw: Column) -> Column:
    """64 hexadecimal digits that only the key's owner can compute."""
    inner = F.sha2(F.concat(F.lit(f"{key}|"), draw.cast("string"), F.lit("|"), identity(entity)), 256)
    return F.sha2(F.concat(F.lit(f"{key}|"), inner), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once instead of wherever it stands."""
    return F.transform(F.array(value), use)[0]


def _redrawn(text: Column, digest: Column, grouped: bool = False) -> Column:
    """The text with other digits and letters; what is neither stays.

    What separates the groups of a ``grouped`` number has no part in the draw.
    """
    def one(char: Column, at: Column, more: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(text, F.lit(1), at), "[^0-9A-Za-z]", "")) if grouped else at
        number = F.conv(F.substring(more, F.pmod(place * 2, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int") + place
        pick = lambda alphabet: F.substring(F.lit(alphabet), F.pmod(number, F.lit(len(alphabet))) + 1, F.lit(1))
        return (F.when(char.rlike("^[0-9]$"), pick("0123456789"))
                .when(char.rlike("^[a-z]$"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(char.rlike("^[A-Z]$"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(char))

    return _once(F.concat(digest, F.sha2(digest, 256)), lambda more: F.array_join(F.transform(F.split(text, ""), lambda char, at: one(char, at, more)), ""))


def surrogate(entity: Column, key: str, draw: Column) -> Column:
    """A replacement of the same kind and format for an entity found by ``PATTERNS``."""
    return _once(_digest(entity, key, draw), lambda digest: _surrogate(entity, digest, draw))


def _surrogate(entity: Column, digest: Column, draw: Column) -> Column:
    number = lambda start: F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
    is_a = lambda kind: entity.rlike(f"^(?:{PATTERNS[kind]})$")
    hexadecimal = F.substring(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(entity))
    part = lambda k: F.pmod(number(1 + 8 * k), F.lit(254)) + 1
    title = F.regexp_extract(entity, r"^(\S+ )", 1)
    script = F.when(F.substring_index(entity, " ", -1).rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    names = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in NAMES.items() for x in pair))
    choice = names[F.concat(script, _gender(entity))]
    # One more name with each draw: there are always more surrogates than people, however many a corpus has.
    pick = lambda k: F.element_at(choice, (F.pmod(F.conv(F.substring(digest, 2 * k + 1, F.lit(2)), 16, 10).cast("int"), F.size(choice)) + 1).cast("int"))
    name = F.concat(title, F.array_join(F.transform(F.sequence(F.lit(0), F.least(draw + 1, F.lit(31))), pick), "-"))
    longer = F.when(draw >= LONGER_FROM, F.translate(F.substring(digest, F.lit(1), F.least(draw - LONGER_FROM + 1, F.lit(64))), "abcdef", "012345")).otherwise("")
    mail = F.concat(_redrawn(F.substring_index(entity, "@", 1), digest), F.lit("@"), F.substring(digest, 40, 10), F.lit(".example.com"))
    return (F.when(is_a("email"), mail).when(entity.rlike("^[0-9a-f]+$") & (F.length(entity) >= 32), hexadecimal)
            .when(entity.startswith("AKIA"), F.concat(F.lit("AKIA"), _redrawn(F.substring(entity, 5, 100), digest)))
            .when(is_a("ip"), F.concat_ws(".", F.when(draw < LONGER_FROM, F.lit(10)).otherwise(F.pmod(number(25), F.lit(223)) + 1), part(0), part(1), part(2)))
            .when(is_a("name"), name)
            .when(entity.rlike("^gh[pousr]_"), F.concat(F.substring(entity, 1, 4), _redrawn(F.substring(entity, 5, 100), digest)))
            .when(entity.rlike(_COUNTRY), F.concat(F.regexp_extract(entity, _COUNTRY, 1), _redrawn(F.regexp_replace(entity, _COUNTRY, ""), digest, grouped=True), longer))
            .otherwise(F.concat(_redrawn(entity, digest, grouped=True), longer)))


def repeated_draws(docs: DataFrame, key: str) -> DataFrame:
    """(entity, draw) of the entities whose first surrogate another entity has or is; draw is 1 or more.

    Entities are told apart by their ``identity``, and so are surrogates.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.where(F.col("text").rlike(HINT)).select(F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("spelling")).distinct()
    entities = found.groupBy(identity(F.col("spelling")).alias("entity")).agg(F.min("spelling").alias("spelling")).checkpoint()
    new = identity(surrogate(F.col("spelling"), key, F.col("draw")))
    drawn = entities.withColumn("draw", F.lit(0)).withColumn("surrogate", new).checkpoint()
    while True:
        # The smallest entity keeps a surrogate that several have.
        holders = drawn.groupBy("surrogate").agg(F.min("entity").alias("holder"), F.count("*").alias("n")).where("n > 1").select("surrogate", "holder")
        shared = drawn.join(holders, "surrogate").where("entity != holder").select("entity")
        taken = drawn.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi").select("entity")
        again = shared.union(taken).distinct().withColumn("again", F.lit(1)).checkpoint()
        if again.isEmpty():
            return drawn.where("draw > 0").select("entity", "draw")
        more = F.col("draw") + F.coalesce("again", F.lit(0))
        drawn = (drawn.join(again, "entity", "left").select("entity", "spelling", more.alias("draw"), "surrogate", "again")
                 .withColumn("surrogate", F.when(F.col("again").isNull(), F.col("surrogate")).otherwise(new)).drop("again").checkpoint())


def _unused(name: str, columns: list[str]) -> str:
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced entities in ``n_replaced``.

    Null and empty texts stay as they are. Rows, their order within a task and
    all other columns are kept; a column of the name ``n_replaced`` is replaced.
    """
    again = repeated_draws(docs, key).checkpoint()
    entities = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    gaps = F.split("text", ANY, -1)
    has_any = F.col("text").rlike(HINT)
    kept = docs.drop("n_replaced")
    if again.isEmpty():
        draw = lambda entity: F.lit(0)
        rows = kept
    else:
        text_id, draws = _unused("text_id", kept.columns), _unused("draws", kept.columns)
        marked = kept.withColumn(text_id, F.xxhash64("text"))
        found = marked.where(has_any).select(text_id, F.explode(F.transform(entities, identity)).alias("entity")).join(again, "entity")
        by_text = found.groupBy(text_id).agg(F.map_from_entries(F.collect_set(F.struct("entity", "draw"))).alias(draws))
        # Read from files, the table has a known size: Spark sends it to the texts if it is small, and shuffles both if not.
        folder = shared_path(docs.sparkSession, "surrogates", new_run_id())
        by_text.write.parquet(folder)
        rows = marked.join(docs.sparkSession.read.parquet(folder), text_id, "left")
        draw = lambda entity: F.coalesce(F.col(draws)[identity(entity)], F.lit(0))
    replaced = F.transform(entities, lambda e: surrogate(e, key, draw(e)))
    text = F.array_join(F.transform(F.arrays_zip(gaps.alias("gap"), replaced.alias("new")), lambda x: F.concat(x["gap"], F.coalesce(x["new"], F.lit("")))), "")
    count = F.when(has_any, F.size(entities)).otherwise(0)
    columns = [F.when(has_any & (count > 0), text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in kept.columns]
    return rows.select(*columns, count.alias("n_replaced"))


def replace_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with surrogates for personal data. The key is for trying things out only."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs, key="example key").select("doc_id", "text", "n_replaced")
