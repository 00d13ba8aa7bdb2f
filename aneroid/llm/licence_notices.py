"""Default notice texts for licence detection. Callers can supply their own table instead."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice as lowercase words. If ``phrases`` is empty, it must match verbatim."""

    label: str
    wording: str
    phrases: tuple[str, ...] = ()


BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
# Creative Commons licence elements, and the combinations to generate notices for.
_CC_ELEMENTS = {
    "by": "attribution",
    "nc": "noncommercial",
    "nd": "noderivatives",
    "sa": "sharealike",
}
_CC_LICENCES = ("by sa", "by nd", "by nc sa", "by nc nd")
# Licences matched by title, as (label, title, required phrase).
_LICENCE_TITLES = (
    ("afl", "academic free license", "academic free"),
    ("artistic", "the artistic license 2 0", "artistic license 2"),
    ("bsl-1", "boost software license", "boost software"),
    ("busl", "business source license 1 1", "business source license"),
    (
        "cddl",
        "common development and distribution license",
        "development and distribution license",
    ),
    ("epl", "eclipse public license", "eclipse public"),
    ("eupl", "european union public licence", "union public licence"),
    ("gfdl", "gnu free documentation license", "gnu free documentation"),
    ("ms-pl", "microsoft public license", "microsoft public license"),
    ("odbl", "open database license", "open database license"),
    ("ofl", "sil open font license", "open font"),
    ("ogl", "open government licence", "open government licence"),
    ("psf", "python software foundation license", "python software foundation license"),
    ("sspl", "server side public license", "server side public license"),
    (
        "zlib",
        "altered source versions must be plainly marked as such",
        "altered source versions",
    ),
)


def _generate_cc_notices() -> Iterator[Notice]:
    for elements in map(str.split, _CC_LICENCES):
        short_name = " ".join(["cc", *elements])
        full_name = " ".join(map(_CC_ELEMENTS.get, elements))
        yield Notice(short_name.replace(" ", "-"), short_name, (short_name,))
        yield Notice(
            short_name.replace(" ", "-"), f"creative commons {full_name}", (full_name,)
        )


# Distinctive excerpts from common licences and their standard notices.
NOTICES = (
    *BASE_NOTICES,
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        ("hereby granted", "free of charge"),
    ),
    Notice(
        "apache-2", "www apache org licenses license 2 0", ("apache org", "license 2 0")
    ),
    Notice("gpl", "gnu general public license", ("gnu general public",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public",)),
    Notice("agpl", "gnu affero general public license", ("affero general public",)),
    Notice("mpl-2", "mozilla public license v 2 0", ("mozilla public", "2 0")),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
        ("source and binary forms", "modification"),
    ),
    Notice(
        "isc",
        "use copy modify and or distribute this software for any purpose with or without fee",
        ("distribute this software", "with or without fee"),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice(
        "cc-by-nc",
        "creative commons attribution noncommercial",
        ("commons", "noncommercial"),
    ),
    *_generate_cc_notices(),
    Notice(
        "cc-by",
        "creative commons attribution 4 0 international",
        ("commons attribution 4",),
    ),
    Notice("cc-by", "cc by 4 0", ("cc by 4 0",)),
    Notice("cc0", "cc0 1 0 universal", ("cc0 1 0",)),
    *(Notice(label, title, (phrase,)) for label, title, phrase in _LICENCE_TITLES),
    Notice("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)
