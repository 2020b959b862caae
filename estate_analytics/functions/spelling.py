"""Russian words for whole-rouble amounts, as a Spark expression.

A number is spelled in groups of three digits, each followed by the name of its
scale.  A counted noun agrees with the last digits of its count: one form after
1, one after 2 to 4, one after the rest and after 11 to 14.  Thousands are
feminine (одна тысяча, две тысячи), all other nouns masculine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number words by digit; teens by the number minus 10.
UNITS = ["", "один", "два", "три", "четыре", "пять", "шесть", "семь", "восемь", "девять"]
UNITS_FEMININE = ["", "одна", "две", *UNITS[3:]]
TEENS = [
    "десять", "одиннадцать", "двенадцать", "тринадцать", "четырнадцать",
    "пятнадцать", "шестнадцать", "семнадцать", "восемнадцать", "девятнадцать",
]
TENS = ["", "", "двадцать", "тридцать", "сорок", "пятьдесят", "шестьдесят", "семьдесят", "восемьдесят", "девяносто"]
HUNDREDS = ["", "сто", "двести", "триста", "четыреста", "пятьсот", "шестьсот", "семьсот", "восемьсот", "девятьсот"]
ROUBLE = ("рубль", "рубля", "рублей")
THOUSAND = ("тысяча", "тысячи", "тысяч")
# Scale words from a million up, each a thousand times the one before.
LARGE = ["миллион", "миллиард", "триллион", "квадриллион", "квинтиллион", "секстиллион", "септиллион", "октиллион"]


def form_after(n: int, forms: tuple[str, str, str]) -> str:
    """The form of a noun that follows the count ``n``."""
    one, few, many = forms
    if n % 100 in range(11, 15) or n % 10 not in range(1, 5):
        return many
    return one if n % 10 == 1 else few


def group_words(n: int, forms: tuple[str, str, str] | None = None, feminine: bool = False) -> str:
    """A number from 0 to 999 in words, with the name of its scale; '' for 0."""
    units = UNITS_FEMININE if feminine else UNITS
    tail = [TEENS[n % 10]] if n % 100 in range(10, 20) else [TENS[n // 10 % 10], units[n % 10]]
    return " ".join(w for w in (HUNDREDS[n // 100], *tail, form_after(n, forms) if forms and n else "") if w)


def _groups(forms: tuple[str, str, str] | None, feminine: bool = False) -> Column:
    """The words of the groups 1 to 999 of one scale; Spark splits the constant text once, when it plans."""
    return F.split(F.lit(",".join(group_words(n, forms, feminine) for n in range(1, 1000))), ",")


def spell_roubles(amount: Column) -> Column:
    """The whole roubles of an amount in words: "двадцать одна тысяча рублей".

    Kopecks are dropped.  Zero is "ноль рублей"; a negative amount starts with
    "минус".  Every amount below 10^28 is spelled and a larger one is an error;
    only NULL gives NULL.  A row costs one array look-up per group of three digits.
    """
    exact = amount.cast("decimal(38,10)")
    whole = F.floor(F.abs(exact))
    # Both halves fit in whole numbers of 64 bits.
    low, high = (whole % F.lit(10**15).cast("decimal(28,0)")).cast("long"), F.floor(whole / F.lit(10**15).cast("decimal(28,0)")).cast("long")
    scales = [None, THOUSAND, *((w, w + "а", w + "ов") for w in LARGE)]
    groups = []
    for k, forms in enumerate(scales):
        n = F.floor((low if k < 5 else high) / F.lit(1000 ** (k % 5))) % 1000
        groups.insert(0, F.get(_groups(forms, feminine=k == 1), (n - 1).cast("int")))
    start = F.when(exact <= -1, F.lit("минус")).when(whole == 0, F.lit("ноль"))
    roubles = F.get(F.split(F.lit(",".join(form_after(n, ROUBLE) for n in range(100))), ","), (low % 100).cast("int"))
    return F.when(amount.isNotNull(), F.concat_ws(" ", start, *groups, roubles))
