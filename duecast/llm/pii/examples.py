"""Synthetic annotated sentences, generated from templates.

Real PII cannot ship with a library, so by default the classifier is trained on synthetic values in common
formats, and on hard negatives that resemble PII but must not be redacted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    lower,
    pmod,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from duecast.llm.pii.candidates import extract_digits, luhn_sum

# Placeholders: # is any digit, ^ a digit from 2 to 9, % a hex digit, ~ a number up to 255, * a filler word, and ! a
# Luhn check digit. Each template is (kind, prefixes, value formats); kind is None for hard negatives.
GENERIC_PREFIXES = ["", "", "* ", "and * ", "it is ", "see ", "*: ", "*, "]
TEMPLATES = [
    (
        "email",
        [*GENERIC_PREFIXES, "mail ", "write to "],
        ["*@*.com", "*.*##@*.org", "* [at] * [dot] com", "*(at)*.net"],
    ),
    (
        "email",
        [*GENERIC_PREFIXES, "contact "],
        ["* at * dot com", "*_* AT * DOT org", "* @ *.com", "*.* at *.org"],
    ),
    (
        "email",
        [*GENERIC_PREFIXES, "mail "],
        ["* dot * at * dot com", "* [dot] * [at] * [dot] org", "*(dot)*(at)*(dot)net"],
    ),
    (
        "ip",
        [*GENERIC_PREFIXES, "host ", "login from "],
        ["~.~.~.~", "~[.]~[.]~[.]~", "~.~.~[.]~", "~.~.~.~"],
    ),
    (
        "ip",
        [*GENERIC_PREFIXES, "server "],
        [
            "2001:db8:%%%%:%%::%%%#",
            "fe80::%%%%:%%%:%%%%",
            "2%%%:%%%%:%%:%%%%:%:%%%%:%%:%",
        ],
    ),
    (
        "card",
        [*GENERIC_PREFIXES, "card ", "Visa "],
        ["4##############!", "4### #### #### ###!", "4###.####.####.###!"],
    ),
    (
        "card",
        [*GENERIC_PREFIXES, "credit card: "],
        ["52##-####-####-###!", "37## ###### ####!", "6011_####_####_###!"],
    ),
    (
        "phone",
        [*GENERIC_PREFIXES, "call ", "Tel: "],
        ["+1 (^##) ^##-####", "(^##) ^##-####", "^##-^##-####", "^##.^##.####"],
    ),
    (
        "phone",
        [*GENERIC_PREFIXES, "phone "],
        ["+44 20 #### ####", "+49 ^## #######", "+33 ^ ## ## ## ##", "+^##########"],
    ),
    (
        "phone",
        [*GENERIC_PREFIXES, "Telefon "],
        ["0^ ## ## ## ##", "0^# #### ####", "0^##/#######", "(0^#) #### ####"],
    ),
    (
        "phone",
        ["call ", "mobile: ", "reach me on "],
        ["^#########", "^##-####", "^## ### ###", "0^#########"],
    ),
    (
        None,
        GENERIC_PREFIXES,
        [
            "20##-0^-1#",
            "1#.0^.20##",
            "0^/1#/19##",
            "19##-20##",
            "1#:3#:4#",
            "20##-0^-1# 1#:3#",
        ],
    ),
    (
        None,
        GENERIC_PREFIXES,
        [
            "^.#########",
            "^ ### ###",
            "^#.###.###",
            "^######",
            "1#########",
            "^## ## # ## ###",
        ],
    ),
    (
        None,
        GENERIC_PREFIXES,
        [
            "1###############",
            "9### #### #### ####",
            "978-#-###-#####-#",
            "^############",
            "####-####",
        ],
    ),
    (
        None,
        GENERIC_PREFIXES,
        [
            "^##.9##.#.##",
            "#.#.#.#.#",
            "look at *.com",
            "hosted at *.*.org",
            "%%:%%:%#",
            "*^#########",
        ],
    ),
    (
        None,
        GENERIC_PREFIXES,
        [
            "0.#########",
            "0.0## 0.### 1.###",
            "^#.## ^#.## ^#.##",
            "^#.#### -^#.####",
            "0.###/0.####",
        ],
    ),
    (
        None,
        ["version ", "release ", "v", "section "],
        ["#.#.#.#", "#.##.#.###", "1#.#.##.#"],
    ),
    (
        None,
        ["order ", "invoice ", "serial: ", "tracking ", "id="],
        ["^##-###-####", "^#########", "0^# #### ####"],
    ),
    (
        None,
        ["total ", "$", "about "],
        ["^ ### ### ### EUR", "^######.## USD", "^######### bytes"],
    ),
]
SUFFIXES = ["", ".", " *", ", *", " and *", "\n*", ")"]
FILLER_WORDS = ["alder", "birch", "cedar", "hazel", "larch", "maple", "rowan", "willow"]
EXAMPLE_COUNT = 4_000


def generate_annotated_examples(
    spark: SparkSession, count: int = EXAMPLE_COUNT, templates: Sequence = TEMPLATES
) -> DataFrame:
    """Generate (doc_id, text, spans) rows. Each sentence contains one value, annotated with a span if it is PII."""
    template_structs = [
        struct(
            lit(kind).cast("string").alias("kind"),
            _choose_by_hash(prefixes, "lead"),
            _choose_by_hash(formats, "value"),
        )
        for kind, prefixes, formats in templates
    ]
    template_rows = spark.range(count).select(
        "id", inline(array(array(*template_structs)[col("id") % len(template_structs)]))
    )
    filled = template_rows.withColumn(
        "ending", _choose_by_hash(SUFFIXES, "ending")
    ).withColumns(
        {
            column_name: _fill_template(column_name)
            for column_name in ("lead", "value", "ending")
        }
    )
    check_digit = pmod(
        -luhn_sum(extract_digits(translate("value", "!", "0"))), 10
    ).cast("string")
    value = replace("value", lit("!"), coalesce(check_digit, lit("")))
    span = struct(
        "kind",
        length("lead").alias("start"),
        (length("lead") + length("value")).alias("end"),
    )
    spans = F.filter(array(span), lambda span: span["kind"].isNotNull())
    return filled.select("id", concat("lead", value, "ending"), spans).toDF(
        "doc_id", "text", "spans"
    )


def _choose_by_hash(options: list[str], name: str) -> Column:
    return split(lit("|".join(options)), r"\|")[
        pmod(F.hash("id", lit(name)), len(options))
    ].alias(name)


def _fill_template(column_name: str) -> Column:
    def expand_placeholder(char: Column, index: Column) -> Column:
        hash_value = pmod(F.hash("id", lit(column_name), index), 1 << 30)
        numeric_value = (
            when(char == "#", hash_value % 10)
            .when(char == "^", hash_value % 8 + 2)
            .when(char == "~", hash_value % 256)
        )
        string_value = when(char == "%", lower(F.hex(hash_value % 16))).when(
            char == "*", lit(FILLER_WORDS)[hash_value % len(FILLER_WORDS)]
        )
        return coalesce(numeric_value.cast("string"), string_value, char)

    return array_join(transform(split(column_name, ""), expand_placeholder), "")
