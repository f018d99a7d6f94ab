"""Default templates for licence detection (see ``templates``)."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template for the licence ``label``. Its kind is ``phrase``, ``notice`` or full ``text``."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*choices: str) -> str:
    return f'<<var;name="wording";original="{choices[0]}";match="{"|".join(choices)}">>'


_COPYRIGHT_HOLDER = '<<var;name="holder";original="the authors";match=".+">>'
_BULLET = '<<var;name="bullet";original="1.";match=".{0,3}";words="1">>'
_LICENSE = _one_of("license", "licence")
_GRANT_VERB = _one_of("licensed", "released", "distributed", "available", "published")

# The shortest phrases that unambiguously identify a licence.
PHRASES = (
    LicenseTemplate("mit", "phrase", "under the MIT license"),
    LicenseTemplate("apache-2", "phrase", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "phrase", "CC BY-NC"),
)


def _build_gnu_notice(label: str, family: str, version: str) -> LicenseTemplate:
    markup = f"""under {_optional("the terms of")} the GNU {family} Public {_LICENSE}
        {_optional("as published by the Free Software Foundation")} {_optional("either")}
        {_one_of(f"version {version}", f"v{version}")}"""
    return LicenseTemplate(label, "notice", markup)


def _build_creative_commons_notice(label: str, terms: str) -> LicenseTemplate:
    version = _one_of("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")
    return LicenseTemplate(
        label, "notice", f"Creative Commons Attribution {terms} {version}"
    )


# Standard notices used to declare a work's licence.
NOTICES = (
    LicenseTemplate(
        "mit",
        "notice",
        f"{_GRANT_VERB} under {_optional('the terms of')} the MIT {_LICENSE}",
    ),
    LicenseTemplate(
        "apache-2",
        "notice",
        f"""{_GRANT_VERB} under the Apache {_LICENSE}, {_optional("Version")} 2.0 <<beginOptional>>
        (the "License"); you may not use this {_one_of("file", "work", "software")} except in
        compliance with the License.<<endOptional>>""",
    ),
    _build_gnu_notice("gpl-2", "General", "2"),
    _build_gnu_notice("gpl-3", "General", "3"),
    _build_gnu_notice("lgpl-2", f"{_one_of('Lesser', 'Library')} General", "2"),
    _build_gnu_notice("lgpl-3", "Lesser General", "3"),
    _build_gnu_notice("agpl-3", "Affero General", "3"),
    LicenseTemplate(
        "mpl-2",
        "notice",
        f"subject to the terms of the Mozilla Public {_LICENSE}, {_one_of('v', 'version')} 2.0",
    ),
    _build_creative_commons_notice("cc-by", ""),
    _build_creative_commons_notice("cc-by-sa", _one_of("ShareAlike", "Share Alike")),
    _build_creative_commons_notice(
        "cc-by-nd", _one_of("NoDerivatives", "NoDerivs", "No Derivatives")
    ),
    _build_creative_commons_notice(
        "cc-by-nc", _one_of("NonCommercial", "Non Commercial")
    ),
    LicenseTemplate("cc-by-sa", "notice", "CC BY-SA"),
    LicenseTemplate("cc0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    LicenseTemplate("all-rights-reserved", "notice", "All rights reserved"),
)

# Full texts of the short permissive licences, which are usually copied rather than cited by name.
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and
    this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
    OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of
    {_one_of("its", "their", "the")} contributors may be used to endorse or promote products derived
    from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY
    {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

TEXTS = (
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3", "text", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
)

DEFAULT_TEMPLATES = (*PHRASES, *NOTICES, *TEXTS)
