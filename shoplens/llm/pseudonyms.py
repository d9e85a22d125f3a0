"""Personal data replaced by pseudonyms of the same format.

Numbers, dates, addresses of machines and e-mail addresses are permuted by a keyed Feistel
network within their format: card and account numbers keep right check digits, a date stays a
date. Equal values get equal pseudonyms in every document, so records stay linked,
and the holder of the key can reverse them. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.patterns import replace_all

ROUNDS = 6
_FREE, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NAME = r"[A-Za-z0-9._%+-]"
#: The formats, in the order in which they are tried at the same place.
FORMATS = {
    "email": rf"(?<!{_NAME}){_NAME}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,20}}[A-Za-z]{{2,}}",
    "iban": rf"{_FREE}[A-Z]{{2}}[0-9]{{2}}(?:[0-9A-Z]{{11,30}}|"
            rf"(?: [0-9A-Z]{{4}}){{2,7}}(?: [0-9A-Z]{{1,3}})?){_END}",
    "date": rf"{_FREE}(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|"
            rf"[0-9]{{2}}[/.][0-9]{{2}}[/.][0-9]{{4}}){_END}",
    "ip": rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9A-Za-z])",
    "card": rf"(?<![0-9]\.){_FREE}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|"
            rf"[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_END}",
    "social": rf"{_FREE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}",
    "phone": rf"{_FREE}(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\)[ .-]?|[0-9]{{3}}[.-])"
             rf"[0-9]{{3,4}}[ .-][0-9]{{4}}{_END}|"
             rf"\+[0-9]{{1,3}}(?:[ .-]?[0-9]{{2,4}}){{2,4}}{_END}",
    # Phone numbers as dialled within a country. Groups of three digits alone (612 345 678) stay:
    # nothing tells them from a large number.
    "national": rf"(?<![0-9][.,]){_FREE}(?:[2-9][0-9]{{2}} [0-9]{{3}} [0-9]{{4}}|0(?:"
                r"[0-9](?:(?:[ .-][0-9]{2}){4}|[ -][0-9]{3,4}[ -][0-9]{4})|"
                r"[0-9]{2} (?:[0-9]{3,4} [0-9]{4}|[0-9]{3} [0-9]{2} [0-9]{2}|[0-9]{6,8})|"
                r"[0-9]{3}(?:[ -][0-9]{3}[ -][0-9]{3,4}|(?:[ -][0-9]{2}){3}|[ -][0-9]{6,8})|"
                rf"[0-9]{{4}}[ -](?:[0-9]{{3}}[ -][0-9]{{3}}|[0-9]{{5,6}}))){_END}",
}
ANY = "|".join(f"(?:{pattern})" for pattern in FORMATS.values())
#: Days from 1900 to 2099, as a product: the two halves of a date's number.
DAYS = (17, 4297)
MOST_TURNS = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 512)


def _number(digest: Column, place: Column | int, below: int) -> Column:
    """A number under ``below`` from eight digits of a digest."""
    digits = F.substr(digest, F.lit(8) * place + 1, F.lit(8))
    return F.conv(digits, 16, 10).cast("long") % below


def _rounds(left: Column, right: Column, mix, reverse: bool) -> Column:
    """A Feistel network: each half in turn is changed by a function of the other."""
    start = F.struct(left.alias("a"), right.alias("b"))
    if reverse:
        return F.aggregate(F.sequence(F.lit(ROUNDS - 1), F.lit(0)), start, lambda h, i: F.struct(
            mix(h["b"], h["a"], i, -1).alias("a"), h["a"].alias("b")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, lambda h, i: F.struct(
        h["b"].alias("a"), mix(h["a"], h["b"], i, 1).alias("b")))


def _numbers(high: Column, low: Column, sizes: tuple[int, int], key: str, reverse: bool) -> Column:
    """Permute pairs of numbers under ``sizes``; the halves change places each round."""
    def mix(changed: Column, other: Column, i: Column, sign: int) -> Column:
        digest = _digest(key, i, other)
        turned = [F.pmod(changed + sign * _number(digest, 0, size), F.lit(size)) for size in sizes]
        return F.when(i % 2 == 0, turned[0]).otherwise(turned[1])
    return _rounds(high.cast("long"), low.cast("long"), mix, reverse)


def _characters(value: Column, key: str, reverse: bool) -> Column:
    """Permute a text within its format: digits stay digits, letters keep their case."""
    def shift(character: Column, by: Column) -> Column:
        code = F.ascii(character)
        turned = lambda first, n: F.char(first + F.pmod(code - first + by, F.lit(n)))
        return (F.when(character.between("0", "9"), turned(48, 10))
                .when(character.between("a", "z"), turned(97, 26))
                .when(character.between("A", "Z"), turned(65, 26)).otherwise(character))

    def mix(changed: Column, other: Column, i: Column, sign: int) -> Column:
        def turned(digest: Column) -> Column:
            return F.array_join(F.transform(F.split(changed, ""), lambda c, at: shift(
                c, sign * _number(digest, at % 16, 1 << 30))), "")
        return _once(_digest(key, i, other), turned)

    half = F.floor(F.length(value) / 2).cast("int")
    done = _rounds(F.substr(value, F.lit(1), half), F.substr(value, half + 1), mix, reverse)
    return _once(done, lambda d: F.concat(d["a"], d["b"]))


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit of a payload."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
            i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0), lambda done, d: done + d)
    return F.pmod(-total, F.lit(10))


#: First digits of card numbers, for lengths other than 16.
ISSUER = r"^(?:4[0-9]{12}|4[0-9]{18}|3[0689][0-9]{12}|3[47][0-9]{13}|(?:62|5[0678]|6[0-9])[0-9]{15,17})$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str, reverse: bool) -> Column:
    """Permute all but the last digit; that stays as right or wrong as it was.

    Any 16 digits count, since account numbers have no common check. Numbers of other lengths need
    an issuer's first digits, which stay, and a right check digit: others are times or book numbers.
    """
    def permuted(kept: int) -> Column:
        front = F.substr(value, F.lit(kept + 1), F.length(value) - kept - 1)
        new = F.concat(F.left(value, F.lit(kept)), _characters(front, key, reverse))
        last = F.pmod(F.right(value, F.lit(1)).cast("int") - _check_digit(
            _digits(F.substr(value, F.lit(1), F.length(value) - 1))), F.lit(10))
        return _once(new, lambda n: F.concat(
            n, F.pmod(_check_digit(_digits(n)) + last, F.lit(10)).cast("string")))

    digits = _digits(value)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    valid = digits.rlike(ISSUER) & (_check_digit(payload) == F.right(digits, F.lit(1)).cast("int"))
    return F.when(F.length(digits) == 16, permuted(0)).when(valid, permuted(2)).otherwise(value)


def _iban(value: Column, key: str, reverse: bool) -> Column:
    """Permute an account number and work out its check digits; the country stays.

    What has the form but not the right check digits is no account number and stays.
    """
    def check(account: Column) -> Column:
        """The two digits that make the number 1 modulo 97, letters counting from 10."""
        moved = F.concat(F.regexp_replace(account, " ", ""), F.left(value, F.lit(2)), F.lit("00"))
        rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda done, c: F.when(
            c < "A", done * 10 + F.ascii(c) - 48).otherwise(done * 100 + F.ascii(c) - 55) % 97)
        return F.lpad((98 - rest).cast("string"), 2, "0")

    account = F.substr(value, F.lit(5))
    new = _once(_characters(account, key, reverse), lambda n: F.concat(
        F.left(value, F.lit(2)), check(n), n))
    return F.when(F.substr(value, F.lit(3), F.lit(2)) == check(account), new).otherwise(value)


def _day(value: Column, form: str) -> Column:
    """Days since 1900 of a date in the given form; NULL if it is none until 2099."""
    day = F.datediff(F.try_to_date(value, form), F.lit("1900-01-01").cast("date"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), day)


def _date(value: Column, key: str, reverse: bool) -> Column:
    """Permute the days from 1900 to 2099; what is no such day stays.

    Dates with slashes may have the day or the month first, and many can be read both ways. They are
    permuted as one set: pairs of numbers up to 31 with a year, again until the result is a date.
    """
    out = value
    for form, shape in (("yyyy-MM-dd", "^[0-9]{4}-"), ("dd.MM.yyyy", r"^[0-9]{2}\.")):
        day = _day(value, form)
        done = _numbers(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, reverse)
        new = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"),
                                       (done["a"] * DAYS[1] + done["b"]).cast("int")), form)
        out = F.when(value.rlike(shape) & day.isNotNull(), new).otherwise(out)

    def readable(text: Column) -> Column:
        return _day(text, "dd/MM/yyyy").isNotNull() | _day(text, "MM/dd/yyyy").isNotNull()

    def turn(text: Column) -> Column:
        part = lambda i: F.element_at(F.split(text, "/"), i).cast("long")
        done = _numbers(part(1) * 31 + part(2) - 32, part(3) - 1900, (31 * 31, 200), key, reverse)
        return _once(done, lambda d: F.concat_ws(
            "/", F.lpad((F.floor(d["a"] / 31) + 1).cast("string"), 2, "0"),
            F.lpad((d["a"] % 31 + 1).cast("string"), 2, "0"), (d["b"] + 1900).cast("string")))

    # Three of five pairs are dates, so that many turns never all fail.
    slashed = F.aggregate(F.sequence(F.lit(2), F.lit(MOST_TURNS)), turn(value), lambda text, _: F.when(
        readable(text), text).otherwise(turn(text)))
    return F.when(value.contains("/"), F.when(readable(value), slashed).otherwise(value)).otherwise(out)


def _machine(value: Column, key: str, reverse: bool) -> Column:
    """Permute the 32-bit number of an address."""
    octet = lambda i: F.element_at(F.split(value, r"\."), i).cast("long")
    done = _numbers(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), (1 << 16, 1 << 16),
                    key, reverse)
    return _once(done, lambda d: F.concat_ws(
        ".", F.floor(d["a"] / 256), d["a"] % 256, F.floor(d["b"] / 256), d["b"] % 256))


def _email(value: Column, key: str, reverse: bool) -> Column:
    """Permute name and host; the top-level domain stays."""
    top = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    rest = F.substr(value, F.lit(1), F.length(value) - F.length(top))
    return F.concat(_characters(rest, key, reverse), top)


def _phone(value: Column, key: str, reverse: bool) -> Column:
    """Permute all digits but a separate country code or the first digit of a national number."""
    fixed = F.when(value.rlike(f"^(?:{FORMATS['national']})$"), F.left(value, F.lit(1))).otherwise(
        F.regexp_extract(value, r"^\+[0-9]+(?=[^0-9])", 0))
    return F.concat(fixed, _characters(F.substr(value, F.length(fixed) + 1), key, reverse))


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of a value in one of the formats, or with ``reverse`` the value of one."""
    is_a = lambda name: value.rlike(f"^(?:{FORMATS[name]})$")
    return (F.when(value.contains("@"), _email(value, key, reverse))
            .when(is_a("iban"), _iban(value, key, reverse))
            .when(is_a("date"), _date(value, key, reverse))
            .when(is_a("ip"), _machine(value, key, reverse))
            .when(is_a("card"), _card(value, key, reverse))
            .when(is_a("social"), _characters(value, key, reverse))
            .otherwise(_phone(value, key, reverse)))


def pseudonymise(text: Column, key: str, reverse: bool = False) -> Column:
    """``text`` with personal data replaced. NULL stays NULL; texts without any stay as they are."""
    return F.when(text.rlike("[0-9@]"), replace_all(
        text, ANY, lambda value: pseudonym(value, key, reverse))).otherwise(text)


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by pseudonyms of the same format.

    All rows and columns stay; each text is treated whole and by itself, so repeated rows stay
    equal. ``key`` decides the pseudonyms: keep it secret and the same for all data to be linked.
    """
    return docs.withColumn(text_col, pseudonymise(F.col(text_col), key))
