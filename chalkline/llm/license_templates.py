"""Text templates used to detect licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the license ``label``. Matching ignores case and punctuation.

    Without ``key_phrases``, the text must match word for word. With them, only the key
    phrases are required, and the rest may be reworded or shifted by a few words.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the four most common license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional license names and distinctive sentences from standard notices.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("for any purpose", "with or without fee"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
