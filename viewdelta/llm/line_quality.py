"""Cleans documents line by line, then rejects those that lose too much text.

Punctuation, navigation and boilerplate rules look at one line at a time; lines that fail go.
Everything runs as built-in column functions inside one scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.llm.common import read_table

BLANK = r"[\x20\x09-\x0D]+"
#: A navigation line holds this many separators at least.
NAVIGATION = r"(?s)^.*?\S\s[|»›•·/>]\s.*?\S\s[|»›•·/>]\s"
#: Phrases of notices and buttons in English, German, French and Spanish.
BOILERPLATE = (r"(?iu)\b(all rights reserved|released under the|terms of (use|service)|privacy policy|cookie policy|"
               r"(uses?|accept|enable) cookies|enable javascript|click here|sign up|log ?in to|subscribe to|"
               r"lorem ipsum|share (this|on)|read more|"
               r"alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|cookies (akzeptieren|zulassen)|"
               r"verwendet cookies|hier klicken|klicken sie hier|newsletter abonnieren|jetzt anmelden|weiterlesen|"
               r"tous droits réservés|conditions d['’]utilisation|politique de confidentialité|"
               r"(utilise des|accepter les) cookies|cliquez ici|inscrivez-vous|abonnez-vous|lire la suite|"
               r"todos los derechos reservados|términos (de uso|y condiciones)|política de (privacidad|cookies)|"
               r"(utiliza|aceptar) cookies|haga clic aquí|suscríbete|regístrate|leer más)(?![\p{L}\p{N}])")
#: Marks that end a sentence, with closing quotes and brackets after them.
ENDED = r"""[.!?…:;。！？]["'”’»)\]]*\s*$"""
SYMBOLS = "#*$%&|<>"


def line_fails(line: Column) -> Column:
    """Whether a line with words is navigation, boilerplate, mostly marks, or unended and short."""
    marks = F.length(F.regexp_replace(line, r"[^!#$%&*]+", ""))
    return (line.rlike(NAVIGATION) | (marks * 8 > F.length(line)) | (line.rlike(BOILERPLATE) & (F.length(line) < 300))
            | (~line.rlike(ENDED) & (F.length(line) < 40)))


def clean_lines(docs: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``docs`` with ``clean_text``, the base measures, ``share_lost``, ``base_failed`` and ``kept``.

    ``share_lost`` is the part of the text, without blank lines, that the failing lines hold; above
    ``most_lost`` a document is rejected. Null and empty texts have no words and are rejected. Repeated rows
    are judged alike. A
    column of ``docs`` that has the name of an added one is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, BLANK), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each window's hash. Most texts have no two alike, and are done with then.
    hashes = F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    # In the others, a sort key has 36 bits of the hash, then the place; equal hashes end up side by side.
    keys = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.transform(
        "_hashes", lambda h, i: F.shiftleft(h, 28).bitwiseOR(i.cast("long"))))
    hashed = lambda k: F.shiftright(k, 28)
    near = F.filter("_keys", lambda k, j: (hashed(k) == hashed(F.get("_keys", j + 1)))
                    | (hashed(k) == hashed(F.get("_keys", j - 1))))
    # Of those few, the words themselves decide.
    place = lambda k: k.bitwiseAND((1 << 28) - 1).cast("int")
    exact = F.array_sort(F.transform("_near", lambda k: F.struct(
        F.concat_ws(" ", F.slice("_words", place(k) + 1, 3)).alias("words"), place(k).alias("at"))))
    twice = F.array_sort(F.transform(F.filter("_exact", lambda w, j: (w["words"] == F.get("_exact", j + 1)["words"]) | (
        w["words"] == F.get("_exact", j - 1)["words"])), lambda w: w["at"]))
    covered = F.aggregate("_twice", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, at: F.struct(
        (s["n"] + at + 3 - F.greatest(at, s["end"])).alias("n"), (at + 3).alias("end")))["n"]
    kept_lines = F.filter("_lines", lambda x: ~line_fails(x))
    out = docs.withColumn("_words", words).withColumn("_lines", lines)
    out = out.withColumn("_hashes", hashes)
    out = out.withColumn("_keys", F.sort_array(F.coalesce(keys, F.array().cast("array<bigint>"))))
    out = out.withColumn("_near", near).withColumn("_exact", exact).withColumn("_twice", twice)
    out = out.withColumns({
        "clean_text": F.array_join(kept_lines, "\n"), "_length": F.length(F.array_join("_lines", "\n")), "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
    out = out.withColumn("share_lost", F.when(F.col("_length") > 0,
                                              1 - F.length("clean_text") / F.col("_length")).otherwise(1.0))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("share_lost") <= most_lost)) \
        .drop("_words", "_lines", "_hashes", "_keys", "_near", "_exact", "_twice", "_length")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of line-first cleaning for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept", "share_lost")
