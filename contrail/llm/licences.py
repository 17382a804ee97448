"""Licences of texts, recognised sentence by sentence.

The known sentences of licence texts and notices are looked for in the normalised text,
however they are wrapped over lines or set in comments. The identifiers found, in their
order, are then matched against rules that each name a sequence of sentences. Everything
happens in the text's own row.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.licence_texts import GOES_ON, RULES, SENTENCES
from contrail.llm.storage import let

# A known sentence starts and ends at one of these or at a line's end, and may have any of them within.
SENTENCE_END = r"[.?!:][^\p{L}\p{N}\s]{0,3}\s"
# Every known sentence holds one of these, so other texts need no closer look.
SIGN = r"(?i)licen[cs]e|permi|redistribut|warrant|public domain|(?:released|distributed)\W+under"
# An SPDX line may join several licences; each then counts as a line of its own.
SPDX = "\nspdx license identifier\n"
SPDX_JOINT = rf" (?:or|and|with) (?<={SPDX}[a-z0-9 ]{{0,200}})"
# The no-endorsement sentence names whoever holds the copyright, such as "Example Inc." or "the University".
ANY_HOLDER = "\nneither the names? of (?:[^ \n]+ ){1,16}?nor (?:the )?names of (?:(?:its|their|any|other) )?contributors".replace(" ", r"[ \n]")
HOLDER = "\nneither the name of the copyright holder nor the names of its contributors"

# Licences that are another one if this sentence follows before their first sentence comes again.
UNLESS_FOLLOWED = {"BSD-2-Clause": "bsd-names"}


def normalised(sentence: str) -> str:
    """Letters and digits in lower case, with one space for anything between them."""
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def sentence_lines(text: Column) -> Column:
    """The text normalised likewise, but with a line break wherever a line or a sentence may end, and one name for all holders."""
    ended = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), SENTENCE_END, "\n")
    lines = F.regexp_replace(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    return F.regexp_replace(F.regexp_replace(lines, SPDX_JOINT, SPDX), ANY_HOLDER, HOLDER)


def _holds(line: Column, name: str, sequence: tuple[str, ...]) -> Column:
    """Whether identifiers, each followed by a space, have the sequence within one copy of the licence."""
    copies = F.split(line, f"(?<= )(?={sequence[0]} )")
    other = UNLESS_FOLLOWED.get(name)
    return F.exists(copies, lambda c: c.rlike("^" + " (?:.* )?".join(sequence) + " ") & (~c.contains(f" {other} ") if other else F.lit(True)))


def find_licences(docs: DataFrame, text_col: str = "text", licences_col: str = "licences",
                  sentences_col: str = "licence_sentences", sentences: dict[str, tuple[str, ...]] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``docs`` with the licences of each whole text and the identifiers of its licence sentences in order.

    Both are empty arrays where there is none, as for null texts. Columns of
    ``docs`` with the same names are replaced.
    """
    known = {normalised(s): name for name, texts in sentences.items() for s in texts}
    ids = F.from_json(F.lit(json.dumps(known)), "map<string, string>")
    # The longest come first, as a line may end where a shorter sentence does.
    goes_on = {normalised(s) for texts in sentences.values() for s in texts if s.endswith(GOES_ON)}
    any_known = "|".join(s.replace(" ", r"[ \n]") + (r"(?=[ \n])" if s in goes_on else r"(?=\n)") for s in sorted(known, key=len, reverse=True))
    hits = F.transform(F.regexp_extract_all(sentence_lines(F.col(text_col)), F.lit(rf"(?<=\n)(?:{any_known})"), F.lit(0)),
                       lambda s: F.element_at(ids, F.translate(s, "\n", " ")))

    def verdict(found: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
        stated = F.array_distinct(F.array_compact(F.array(*[
            F.when(_holds(line, name, sequence) if sequence[1:] else F.array_contains(found, sequence[0]), F.lit(name)) for name, sequence in rules])))
        return F.struct(found.alias("ids"), stated.alias("names"))

    whole = f"licences in {text_col}"
    none = F.array().cast("array<string>")
    scanned = docs.withColumn(whole, F.when(F.col(text_col).rlike(SIGN), let(hits, verdict)).otherwise(
        F.struct(none.alias("ids"), none.alias("names"))))
    return scanned.withColumns({licences_col: F.col(f"`{whole}`")["names"], sentences_col: F.col(f"`{whole}`")["ids"]}).drop(whole)
