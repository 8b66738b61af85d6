"""Personal data replaced by surrogates of the same kind and form.

The same entity gets the same surrogate in every document, different entities get different ones, and
no surrogate is a value that stands in the texts. Surrogates depend on a secret key alone, so later
runs with the same key agree, but for the few that had to be drawn again. A form with too few free
values, such as `a@b.com`, gets longer surrogates after some attempts, so the search ends.

A name is a given name in common use, or any capitalised word after a title or words such as "my name
is", with the family name that follows. Where a text has a full name, its given or family name alone
gets the matching part of the surrogate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.chunks import wrapped
from clickcredit.llm.storage import stored

#: Given names by script and gender; a surrogate comes from the list of the name it replaces.
GIVEN = {
    "latin f": ["Anna", "Maria", "Emma", "Laura", "Julia", "Sophie", "Elena", "Clara", "Alice", "Lucia", "Sarah", "Nora"],
    "latin m": ["John", "Peter", "Lucas", "Daniel", "Thomas", "Martin", "Carlos", "Pierre", "David", "Paul", "Felix", "Hugo"],
    "cyrillic f": ["Анна", "Мария", "Елена", "Ольга", "Ирина", "Татьяна", "Наталья", "Светлана"],
    "cyrillic m": ["Иван", "Пётр", "Сергей", "Андрей", "Дмитрий", "Алексей", "Михаил", "Николай"],
}
SYLLABLES = {"latin": ["ba", "del", "kor", "lin", "mar", "nes", "or", "pel", "ras", "sten", "tor", "ven", "wil", "zan", "hof", "gar"],
             "cyrillic": ["ба", "дел", "кор", "лин", "мар", "нес", "ор", "пел", "рас", "стен", "тор", "вен", "вил", "зан", "гор", "гар"]}
#: Further given names in common use. They are found in texts, and replaced by names of the lists above.
COMMON = {
    "f": ["Amanda", "Amelia", "Andrea", "Angela", "Anita", "Barbara", "Beatriz", "Brigitte", "Camille", "Carmen", "Caroline", "Catherine", "Charlotte",
          "Christine", "Claudia", "Deborah", "Elizabeth", "Emily", "Eva", "Fatima", "Hannah", "Helen", "Ingrid", "Isabel", "Jennifer", "Jessica", "Karen",
          "Katharina", "Linda", "Lisa", "Margaret", "Marie", "Mary", "Michelle", "Monika", "Nancy", "Olivia", "Patricia", "Petra", "Rachel", "Rebecca",
          "Sabine", "Sandra", "Sofia", "Susan", "Ursula", "Victoria", "Екатерина", "Людмила", "Юлия"],
    "m": ["Ahmed", "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Brian", "Charles", "Christian", "Christopher", "Diego", "Edward",
          "Eric", "Fernando", "Francisco", "François", "George", "Hans", "Henry", "Jacques", "James", "Javier", "Jean", "Joseph", "Juan", "Jürgen", "Kevin",
          "Klaus", "Luis", "Manuel", "Matthew", "Michael", "Miguel", "Mohammed", "Nicolas", "Pablo", "Patrick", "Philip", "Richard", "Robert", "Stefan",
          "Steven", "William", "Wolfgang", "Александр", "Борис", "Павел", "Виктор", "Владимир"],
}
TITLES = "Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Signora?|Господин|Госпожа"
INTRODUCED = "[Nn]ame is|[Nn]ame ist|heiße|m'appelle|[Mm]e llamo|зовут|[Ss]igned by"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]\d)"
DIGITS = (r"(?<!\w)(?:\+\d{1,3}[ -]?(?:\(\d{2,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}-\d{2}-\d{4}"
          r"|\d{4}(?:[ -]?\d{4}){3})(?!\w)")
WORD = r"(?:\p{Lu}['’]|Mc|Mac)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
KNOWN = "|".join(n for names in (*GIVEN.values(), *COMMON.values()) for n in names)
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?!(?:{TITLES})(?!\p{{L}}))(?:(?:(?:{KNOWN})(?:-\p{{Lu}}\p{{Ll}}+)?|(?<=(?:{TITLES}|{INTRODUCED})\.?\x20){WORD})(?:\x20\p{{Lu}}\.)?\x20{WORD}"
        rf"|(?<=(?:{TITLES})\.?\x20){WORD})(?!\p{{L}})")
ENTITY = f"{EMAIL}|{ADDRESS}|{DIGITS}|{NAME}"
#: Calling codes of one and two digits; all others have three.
CALLING = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Attempts before surrogates get longer.
SAME_LENGTH = 3


def canonical(value: Column) -> Column:
    """The entity behind a value: digits without their grouping, e-mail addresses without their case, names without initials."""
    digits = F.concat(F.when(value.startswith("+"), "+").otherwise(""), F.regexp_replace(value, r"\D", ""))
    return F.when(value.contains("@"), F.lower(value)).when(value.rlike(r"^[\d +()-]+$"), digits).otherwise(F.regexp_replace(value, r" \p{Lu}\. ", " "))


def luhn(digits: Column) -> Column:
    """The checksum of a card number; 0 for a valid one."""
    doubled = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0), lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10


def number(digest: Column, i: Column | int, below: Column | int) -> Column:
    """A number under `below` from place `i` of a hexadecimal digest."""
    return F.conv(F.substring(digest, (F.lit(i) * 5) % 56 + 1, F.lit(8)), 16, 10).cast("long") % F.lit(below)


def pick(items: list[str], digest: Column, i: int) -> Column:
    return F.get(F.array(*map(F.lit, items)), number(digest, i, len(items)).cast("int"))


def surrogate(entity: str, turn: str, key: str) -> Column:
    """What replaces an entity at the given attempt."""
    value = F.col(entity)
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), F.col(turn), value), 256)
    longer = F.sha2(F.concat(digest, F.lit("+")), 256)

    def char(c: Column, i: Column) -> Column:
        at = number(F.when(F.floor(i / 11) % 2 == 0, digest).otherwise(longer), i, 260)
        return F.when(c.rlike("[0-9]"), (at % 10).cast("string")).when(c.rlike("[a-z]"), F.char(at % 26 + 97)).otherwise(c)

    changed = lambda text: F.array_join(F.transform(F.split(text, ""), char), "")
    extra = F.greatest(F.col(turn) - SAME_LENGTH, F.lit(0))
    zeros = F.repeat(F.lit("0"), extra)
    email = F.concat(changed(F.concat(F.substring_index(value, "@", 1), zeros, F.regexp_extract(value, r"(@.*)\.[^.]*$", 1))), F.lit("."), F.substring_index(value, ".", -1))
    card = F.concat(F.substring(value, 1, 1), F.substring(changed(value), 2, 14))
    card = F.concat(card, ((10 - luhn(F.concat(card, F.lit("0")))) % 10).cast("string"))
    code = F.regexp_extract(value, CALLING, 0)
    digits = F.concat(code, changed(F.concat(F.regexp_replace(value, CALLING, ""), zeros)))
    address = F.concat_ws(".", *[(number(digest, i, 254) + 1).cast("string") for i in range(4)])
    address = F.when(extra > 0, F.concat_ws(":", address, (number(longer, 1, 60000) + 1024).cast("string"))).otherwise(address)
    return (F.when(value.contains("@"), email).when((F.length(value) == 16) & value.rlike(r"^\d+$") & (luhn(value) == 0), card)
            .when(value.rlike(r"^\+?\d+$"), digits).when(value.rlike(r"^[\d.]+$"), address).otherwise(name(value, digest, longer, extra)))


def name(value: Column, digest: Column, longer: Column, extra: Column) -> Column:
    """Another name of the same script and gender; a family name alone gives one alone.

    A given name of no list counts as female if it ends in a, as does a Cyrillic family name alone.
    """
    first = F.regexp_extract(value, r"^\p{L}+", 0)
    women, men = ([n for group, names in GIVEN.items() if group.endswith(g) for n in names] + COMMON[g] for g in "fm")
    female = first.isin(women) | (~first.isin(men) & first.rlike("[aая]$"))
    out = F.lit(None).cast("string")
    for group, given in GIVEN.items():
        script, gender = group.split()
        letters = "aeioulmnrstdbgkv" if script == "latin" else "аеиоулмнрстдбгкв"
        ending = {"latin f": "", "latin m": "", "cyrillic f": "ова", "cyrillic m": "ов"}[group]
        family = F.initcap(F.concat(*[pick(SYLLABLES[script], digest, i) for i in range(1, 5)], F.translate(F.substring(longer, F.lit(1), extra), "0123456789abcdef", letters), F.lit(ending)))
        fits = (value.rlike(r"^\p{IsCyrillic}") == F.lit(script == "cyrillic")) & (female == F.lit(gender == "f"))
        out = F.when(fits, F.when(value.contains(" "), F.concat_ws(" ", pick(given, digest, 0), family)).otherwise(family)).otherwise(out)
    return out


def in_form(value: Column, new: Column) -> Column:
    """A surrogate written as the value is: digits grouped alike, capitals if it has no small letters."""
    plain = F.regexp_replace(new, r"\D", "")
    start = F.struct(F.lit(1).alias("i"), F.lit("").alias("out"))
    take = lambda a, c: F.when(c.rlike("[0-9]"), F.struct((a["i"] + 1).alias("i"), F.concat(a["out"], F.substring(plain, a["i"], F.lit(1))).alias("out"))).otherwise(
        F.struct(a["i"].alias("i"), F.concat(a["out"], c).alias("out")))
    # A longer surrogate has digits left over.
    grouped = F.aggregate(F.split(value, ""), start, take, lambda a: F.concat(a["out"], F.substring(plain, a["i"], F.length(plain))))
    return F.when(value.rlike(r"^[\d +()-]+$"), grouped).when(value.contains("@") & (value == F.upper(value)), F.upper(new)).otherwise(new)


def assigned(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each `entity`, all different and none of them an entity."""
    taken = stored(entities.withColumn("turn", F.lit(0)).withColumn("new", surrogate("entity", "turn", key)), "surrogates")
    while True:
        # Of entities with one surrogate, the first keeps it; a partial minimum finds it, however many there are.
        first = taken.groupBy("new").agg(F.min(F.struct("turn", "entity"))["entity"].alias("keeps"), F.count("*").alias("n"))
        bad = first.where("n > 1").select("new", "keeps").union(first.join(entities, F.col("new") == F.col("entity"), "left_semi").select("new", F.lit(None).cast("string")))
        bad = bad.groupBy("new").agg(F.when(F.count("*") == F.count("keeps"), F.first("keeps")).alias("keeps"), F.lit(True).alias("bad"))
        checked = stored(taken.join(bad, "new", "left").withColumn("again", F.col("bad").isNotNull() & ~F.col("entity").eqNullSafe(F.col("keeps"))), "surrogates")
        if checked.where("again").isEmpty():
            return taken.select("entity", "new")
        turned = checked.select("entity", (F.col("turn") + F.col("again").cast("int")).alias("turn"))
        taken = stored(turned.withColumn("new", surrogate("entity", "turn", key)), "surrogates")


def name_parts(found: Column) -> Column:
    """Given and family names of the full names among `found` (value, new), each with its part of the surrogate."""
    full = F.filter(found, lambda x: x["value"].rlike(r"^\p{L}[^@]* "))
    part = lambda side: F.transform(full, lambda x: F.struct(F.substring_index(x["value"], " ", side).alias("old"), F.substring_index(x["new"], " ", side).alias("new")))
    return F.concat(part(1), part(-1))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and identity numbers, and names.

    Digits stay digits in the same grouping, a phone number keeps its calling code, a valid card number
    stays valid, a name keeps its gender and script, an e-mail address its top-level domain. Returns the
    columns of `docs` with the new text, and `n_replaced`. A null text stays null. An input column
    `n_replaced` is replaced.
    """
    rows = docs.select(*wrapped(docs, text))
    has = F.coalesce(F.col("body").rlike(ENTITY), F.lit(False))
    texts = rows.where(has).select("body").distinct().select(F.sha2("body", 256).alias("id"), F.split("body", ENTITY).alias("gaps"), F.regexp_extract_all("body", F.lit(ENTITY), 0).alias("found"))
    texts = stored(texts, "texts")
    placed = texts.select("id", F.posexplode("found").alias("i", "value"))
    values = placed.select("value").distinct().withColumn("entity", canonical(F.col("value")))
    names = assigned(stored(values.select("entity").distinct(), "entities"), key)
    written = values.join(names, "entity").select("value", in_form(F.col("value"), F.col("new")).alias("new"))
    by_text = placed.join(written, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("i", "value", "new"))).alias("new"))
    by_text = by_text.select("id", "new", name_parts(F.col("new")).alias("parts"))
    part = lambda word: F.get(F.filter("parts", lambda p: p["old"] == word), F.lit(0))["new"]
    alone = rf"(?<!\p{{L}}){WORD}(?!\p{{L}})"
    words = lambda gap: F.regexp_extract_all(gap, F.lit(alone), 0)
    renamed = lambda gap: F.array_join(F.zip_with(F.split(gap, alone), words(gap), lambda between, word: F.concat(between, F.coalesce(part(word), word, F.lit("")))), "")
    some = F.size("parts") > 0
    gaps = F.when(some, F.transform("gaps", renamed)).otherwise(F.col("gaps"))
    pieces = F.zip_with(gaps, "new", lambda gap, x: F.concat(gap, F.coalesce(part(x["value"]), x["new"], F.lit(""))))
    alone_too = F.when(some, F.aggregate("gaps", F.lit(0), lambda n, gap: n + F.size(F.filter(words(gap), lambda word: part(word).isNotNull())))).otherwise(0)
    changed = texts.join(by_text, "id").select("id", F.array_join(pieces, "").alias("changed"), (F.size("found") + alone_too).cast("long").alias("n_replaced"))
    with_data = rows.where(has).withColumn("id", F.sha2("body", 256)).join(changed, "id").select("row", F.col("changed").alias("body"), "n_replaced")
    out = rows.where(~has).select("row", "body", F.lit(0).cast("long").alias("n_replaced")).union(with_data)
    return out.select(*[F.col("body").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "n_replaced"], "n_replaced")
