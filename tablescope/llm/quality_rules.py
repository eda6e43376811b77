"""Line-first cleaning: judge every line, then the document by what is left.

A line fails when it reads like navigation (separated items or menu words), like a
licence or site notice, or when marks that prose does not use crowd its words.
Failing lines are removed; a document that loses too much of its text with
them is rejected. Everything is one projection of Spark SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
#: Phrases that mark a line as a licence, copyright or site notice if it starts with them or holds little else.
NOTICE_PHRASES = (
    "all rights reserved", "licensed under", "copyright (c)", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "subscribe to our", "sign up for our", "enable javascript",
)
#: The start of a notice: one of the phrases, or what the licence is for.
NOTICE_START = (r"(?i)^[^\p{L}\p{N}]*+(?:" + "|".join(re.escape(phrase) for phrase in NOTICE_PHRASES)
                + r"|(?:this|these|all) (?:\S+ ){1,3}(?:is|are) licensed under)")
#: A mark that is neither a letter, digit or space nor ordinary punctuation of prose in any script.
ODD_MARK = r"[^\p{L}\p{M}\p{N}\s.,;:?!'\"()\-‘-”–—«»¿¡…、。，．！？：；（）「」『』《》・।،؛؟۔]"
#: Signs that stand between the items of a menu or a breadcrumb trail.
ITEM_SEPARATOR = r"(?<=\s)[>»›·•/→](?=\s)"
#: Words that menus and footers are made of.
MENU_WORDS = ("about", "account", "archive", "blog", "careers", "cart", "categories", "checkout", "contact", "cookies", "faq",
              "forum", "gallery", "help", "home", "imprint", "jobs", "login", "logout", "menu", "news", "newsletter", "next",
              "previous", "privacy", "products", "register", "search", "services", "settings", "share", "shop", "sign in",
              "sign up", "sitemap", "subscribe", "support", "terms")
MENU_WORD = r"(?<![\p{L}\p{N}])(?:" + "|".join(MENU_WORDS) + r")(?![\p{L}\p{N}])"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACES + "+"), "")


def _repeated_window_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at,
                                                                                  F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        starts = _let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["key"] == x["key"]) | (F.get(s, i + 1)["key"] == x["key"]),
            F.get(s, i - 1)["key"] == x["key"], F.get(s, i + 1)["key"] == x["key"], F.lit(False))))
        return _let(F.array_sort(F.transform(starts, lambda x: x["at"])), covered)

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, width)))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(0))

    return F.when(F.size(words) > width, _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def line_passes(line: Column, max_odd_marks: float = 0.5, max_separators: int = 3, max_notice: float = 0.4,
                max_menu_words: float = 0.6) -> Column:
    """Whether one line reads like text: no notice, no navigation, at most ``max_odd_marks`` odd marks a word.

    A notice starts with a notice phrase, or such phrases make up ``max_notice`` of its characters or more.
    Navigation has ``max_separators`` bars or other item separators, or at least
    three menu words that are ``max_menu_words`` of all its words, and no full stop.
    """
    lowered = F.lower(line)
    in_phrases = sum((F.when(lowered.contains(phrase), len(phrase)).otherwise(0) for phrase in NOTICE_PHRASES), F.lit(0))
    longest = int(sum(map(len, NOTICE_PHRASES)) / max_notice)  # no longer line can hold that share
    notice = line.rlike(NOTICE_START) | (F.length(line) <= longest) & (in_phrases >= max_notice * F.length(line))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    gaps = F.length(line) - F.length(F.replace(F.trim(line), F.lit(" "), F.lit("")))
    menu_words = F.regexp_count(lowered, F.lit(MENU_WORD))
    # Prose ends its sentences, so most lines are cleared by their last character alone.
    is_sentence = F.rtrim(line).substr(-1, 1).isin(".", "!", "?", "。", "！", "？")
    is_menu = ~is_sentence & ((F.regexp_count(line, F.lit(ITEM_SEPARATOR)) >= max_separators)
                              | (menu_words >= 3) & (menu_words >= max_menu_words * (gaps + 1)))
    return (~notice & (bars < max_separators) & ~is_menu
            & (F.regexp_count(line, F.lit(ODD_MARK)) <= max_odd_marks * (gaps + 1)))


def apply_quality_rules(documents: DataFrame, text: str = "text", min_words: int = 20, window: int = 8,
                        max_repeated_percent: int = 30, min_text_left: float = 0.5) -> DataFrame:
    """Measure and judge every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text`` (the lines
    that pass). ``base_failed`` marks texts with fewer than ``min_words`` words
    or more than ``max_repeated_percent`` % of them in repeated windows; such
    texts are not kept, and others are kept when the passing lines hold at
    least ``min_text_left`` of the characters. Null text counts as empty, and
    columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.length(F.trim(F.translate(line, "\t\n\x0b\x0c\r", "     "))) > 0
    lines = F.filter(F.split(body, "\n"), has_word)
    passing = F.filter(F.split(body, "\n"), lambda line: ~has_word(line) | line_passes(line))
    words = _let(split_words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_window_words(w, window).cast("long").alias("n_repeat_words")))
    measured = documents.withColumns({
        "_words": words,
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(passing, "\n"),
    })
    failed = ((F.col("_words.n_words") < min_words)
              | (100 * F.col("_words.n_repeat_words") > max_repeated_percent * F.col("_words.n_words")))
    return measured.withColumns({
        "n_words": F.col("_words.n_words"), "word_chars": F.col("_words.word_chars"),
        "n_repeat_words": F.col("_words.n_repeat_words"), "base_failed": failed,
        "kept": ~failed & (F.length("clean_text") >= min_text_left * F.length(body)),
    }).drop("_words")
