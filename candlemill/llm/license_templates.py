"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license. A match may differ in up to ``max_edit_percent`` of its words.

    Full-notice templates also specify the license ``variant``.
    """

    name: str
    label: str
    text: str
    max_edit_percent: int = 0
    variant: str | None = None


def _phrase_template(text: str, label: str) -> Template:
    return Template(text, label, text)


def _notice_template(label: str, text: str) -> Template:
    return Template(f"{label} notice", label, text, max_edit_percent=20)


def _full_notice_template(variant: str, label: str, *paragraphs: str) -> Template:
    return Template(
        variant, label, " ".join(paragraphs), max_edit_percent=10, variant=variant
    )


# Names of the three most common software licenses (exact match).
BASE_PHRASES = (
    _phrase_template("mit license", "mit"),
    _phrase_template("apache license", "apache"),
    _phrase_template("general public license", "gpl"),
)

# Names of other licenses and terms (exact match).
OTHER_PHRASES = (
    _phrase_template("affero general public license", "agpl"),
    _phrase_template("lesser general public license", "lgpl"),
    _phrase_template("mozilla public license", "mpl"),
    _phrase_template("bsd license", "bsd"),
    _phrase_template("cc by 4.0", "cc-by"),
    _phrase_template("cc by-nc", "cc-by-nc"),
    _phrase_template("cc by-nd", "cc-by-nd"),
    _phrase_template("cc by-sa", "cc-by-sa"),
    _phrase_template("cc0 1.0", "cc0"),
    _phrase_template("all rights reserved", "proprietary"),
)

# Opening text of standard open-source license notices (fuzzy match).
NOTICES = (
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    _notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    _notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    _notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Clauses used to assemble the BSD license variants.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)

# The standard GNU license header, and the placeholder values for each variant.
_GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_GNU_VARIANTS = {
    "gpl-2.0": ("program", "General", "2"),
    "gpl-3.0": ("program", "General", "3"),
    "lgpl-2.1": ("library", "Lesser General", "2.1"),
    "lgpl-3.0": ("library", "Lesser General", "3"),
    "agpl-3.0": ("program", "Affero General", "3"),
}

FULL_NOTICES = (
    _full_notice_template("bsd-2-clause", "bsd", _BSD_CONDITIONS, _BSD_DISCLAIMER),
    _full_notice_template(
        "bsd-3-clause", "bsd", _BSD_CONDITIONS, "3.", _BSD_ENDORSEMENT, _BSD_DISCLAIMER
    ),
    _full_notice_template(
        "bsd-4-clause",
        "bsd",
        _BSD_CONDITIONS,
        "3.",
        _BSD_ADVERTISING,
        "4.",
        _BSD_ENDORSEMENT,
        _BSD_DISCLAIMER,
    ),
    *(
        _full_notice_template(variant, "gpl", _GNU_NOTICE.format(*args))
        for variant, args in _GNU_VARIANTS.items()
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES + FULL_NOTICES
