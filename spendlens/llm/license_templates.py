"""License notice templates for the license scanner, written in SPDX License List template markup.

`<<beginOptional>>` and `<<endOptional>>` enclose optional text and may be nested. `<<var;name="x">>` is a wildcard for
up to 20 words, `max="5"` overrides that limit, and `match="this|or that"` restricts it to the listed alternatives.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Template markup for a `label`. A `mention` only names a license or claim; other templates are full notices."""

    label: str
    markup: str
    mention: bool = False


MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", mention=True),
    LicenseTemplate("gpl", "General Public License", mention=True),
    LicenseTemplate("reserved", "All rights reserved", mention=True),
)

_GRANT_CLAUSE = """<<beginOptional>>This <<var;name="work";max="3">> is<<endOptional>>
    <<var;name="granted";match="licensed|released|distributed|published|available">> under
    <<beginOptional>>the terms of<<endOptional>>
    <<beginOptional>><<var;name="article";match="the|a|an">><<endOptional>>"""
_LICENSE_WORD = '<<var;name="license";match="license|licence">>'
_GNU_VERSION = '<<var;name="version";match="1|2|2.0|2.1|3|3.0">>'
_CC_VERSION = '<<var;name="version";match="1.0|2.0|2.5|3.0|4.0">>'

# Keywords that distinguish the variants within each license family.
_GNU_VARIANTS = {"gnu-gpl": "", "gnu-lgpl": "Lesser", "gnu-agpl": "Affero"}
_CC_VARIANTS = {
    "cc-attribution": ("", ""),
    "cc-by-sa": ("SA", "ShareAlike"),
    "cc-by-nd": ("ND", "NoDerivatives"),
    "cc-by-nc": ("NC", "NonCommercial"),
    "cc-by-nc-sa": ("NC-SA", "NonCommercial-ShareAlike"),
    "cc-by-nc-nd": ("NC-ND", "NonCommercial-NoDerivatives"),
}

# Standard headers, grant clauses and typical one-line notices of common licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate("mit", f"{_GRANT_CLAUSE} MIT {_LICENSE_WORD}"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";max="12">> to deal in the <<var;name="work";match="Software|Materials">> without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies <<beginOptional>>of the Software, and to permit persons to whom the Software is furnished to do
        so<<beginOptional>>, subject to the following conditions:<<endOptional>><<endOptional>>""",
    ),
    LicenseTemplate(
        "apache-2.0",
        f"""{_GRANT_CLAUSE} Apache <<beginOptional>>{_LICENSE_WORD}<<endOptional>> <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use <<var;name="work";max="4">> except in compliance with the
        License.<<endOptional>>""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<var;name="bullet";max="1">> Redistributions of source code must retain the
        <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;name="version";match="v.|version">> 2.0.""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "cc0",
        f"{_GRANT_CLAUSE} <<beginOptional>>Creative Commons<<endOptional>> CC0 <<beginOptional>>1.0<<endOptional>>",
    ),
    LicenseTemplate(
        "copyright", 'Copyright <<var;name="holder">> All rights reserved.'
    ),
    *(
        LicenseTemplate(label, markup)
        for label, variant in _GNU_VARIANTS.items()
        for markup in (
            f"{_GRANT_CLAUSE} GNU {variant} General Public {_LICENSE_WORD} <<beginOptional>>version {_GNU_VERSION}<<endOptional>>",
            f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General
            Public License <<beginOptional>>version {_GNU_VERSION}<<endOptional>> as published by the Free Software
            Foundation""",
        )
    ),
    *(
        LicenseTemplate(
            label,
            f"""{_GRANT_CLAUSE} <<var;name="license";match="CC BY {short_name}|Creative Commons Attribution {long_name}">>
            {_CC_VERSION} <<beginOptional>>International {_LICENSE_WORD}<<endOptional>>""",
        )
        for label, (short_name, long_name) in _CC_VARIANTS.items()
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES
