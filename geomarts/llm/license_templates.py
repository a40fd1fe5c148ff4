"""Default license name and notice templates for license detection."""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

# Word separators, treated like a space: all other non-alphanumeric ASCII characters.
SEPARATOR_PATTERN = r"[\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NGRAM_SIZES = (4, 2, 1)
NOTICE_MAX_EDIT_RATIO = 0.15


def split_license_words(text: str) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return list(
        filter(
            None,
            re.sub(SEPARATOR_PATTERN, " ", text).encode().lower().decode().split(" "),
        )
    )


@dataclass(frozen=True)
class Template:
    """License text for ``label``, matched with a word edit ratio of at most ``max_edit_share``."""

    label: str
    text: str
    max_edit_share: float = 0.0

    def __post_init__(self) -> None:
        if not self.words or not 0 <= self.max_edit_share < 1:
            raise ValueError(
                f"{self.label}: a template needs words and an edit share below 1"
            )

    @functools.cached_property
    def words(self) -> list[str]:
        """The normalised words used for matching."""
        return split_license_words(self.text)

    @property
    def max_edits(self) -> int:
        """The maximum number of word insertions, deletions and substitutions in a match."""
        return int(self.max_edit_share * len(self.words))

    def sure_votes(self, ngram_size: int) -> int:
        """Return a lower bound on the number of n-grams that any match shares with the template.

        Each edit changes at most ``ngram_size`` n-grams.
        """
        return len(self.words) - ngram_size + 1 - ngram_size * self.max_edits

    @property
    def gram_size(self) -> int:
        """The largest n-gram size that guarantees no false negatives."""
        return next(size for size in NGRAM_SIZES if self.sure_votes(size) > 0)


# Names of the four most common license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Other license names. These must match exactly, since a single word can change the license.
OTHER_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Standard grant notices for the public licenses.
_NOTICE_TEXTS = {
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
    "this file except in compliance with the License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
NOTICES = tuple(
    Template(label, text, NOTICE_MAX_EDIT_RATIO)
    for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
