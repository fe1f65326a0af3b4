"""Sentences of well-known licences, and the sentence orders that identify them.

Short statements are written as :func:`ledgerlake.llm.licenses.normalize` leaves
them: lower case, words joined by one space, numbers as ``#``.  Official notices are
kept as they are published; :mod:`ledgerlake.llm.licenses` cuts them into sentences.
"""

SENTENCES = {
    "apache-reference": "licensed under the apache license version #",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license #",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-limits": "see the license for the specific language governing permissions and limitations under the license",
    "mit-reference": "released under the mit license",
    "mit-reference-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "unlicense-opening": "this is free and unencumbered software released into the public domain",
    "spdx": "spdx license identifier",
    "gpl-work": "this work is licensed under the gnu general public license version #",
    "gpl-reference": "licensed under the gnu general public license version #",
    "lgpl-reference": "licensed under the gnu lesser general public license version #",
    "cc-by": "licensed under cc by #",
    "cc-by-sa": "licensed under cc by sa #",
    "cc-by-nc": "licensed under cc by nc #",
    "cc-by-nd": "licensed under cc by nd #",
    "cc-by-nc-sa": "licensed under cc by nc sa #",
    "cc-by-nc-nd": "licensed under cc by nc nd #",
    "cc-zero": "licensed under cc# #",
}

# Endings of sentences that begin with a name, which may hold a full stop itself.
SENTENCE_ENDINGS = {
    "bsd-names": (
        " may be used to endorse or promote products derived from this software without specific prior written permission",
        " may not be used to endorse or promote products derived from this software without specific prior written permission",
    ),
}

# Licences by their short names; # stands for a number.
SHORT_NAMES = {
    "mit": "MIT", "isc": "ISC", "unlicense": "Unlicense", "apache #": "Apache", "bsd # clause": "BSD-#-Clause", "mpl #": "MPL",
    "cc# #": "CC0", "cc by #": "CC-BY", "cc by sa #": "CC-BY-SA", "cc by nc #": "CC-BY-NC", "cc by nd #": "CC-BY-ND",
    "cc by nc sa #": "CC-BY-NC-SA", "cc by nc nd #": "CC-BY-NC-ND",
    **{f"{name.lower()} #{ending}": name for name in ("GPL", "LGPL", "AGPL", "GFDL") for ending in ("", " only", " or later")},
}

# Licence and the sentences that state it, in order.  A # takes the number that is named.
RULES = (
    *((license_name, ("spdx", short)) for short, license_name in SHORT_NAMES.items()),
    ("Unlicense", ("unlicense-opening",)),
    ("Apache", ("apache-reference", "apache-use", "apache-copy", "apache-as-is", "apache-limits")),
    ("Apache", ("apache-reference",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-reference",)),
    ("MIT", ("mit-reference-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("GPL", ("gpl-work",)),
    ("GPL", ("gpl-reference",)),
    ("LGPL", ("lgpl-reference",)),
    ("CC-BY", ("cc-by",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC0", ("cc-zero",)),
)

APACHE_OPENING = 'Licensed under the Apache License, Version 2.0 (the "License");'
APACHE_NOTICE = APACHE_OPENING + """
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

MPL_OPENING = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
MPL_NOTICE = MPL_OPENING + """
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_LICENSES = {
    "GPL": ("GNU General Public License",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL": ("GNU Affero General Public License",),
}
# Many programs put their own name into the opening, so it may be missing.
GNU_OPENINGS = ("", "This program is free software: ", "This library is free software: ")
GNU_GRANT = "you can redistribute it and/or modify it under the terms of the {} "
GNU_VERSIONS = (
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "as published by the Free Software Foundation, version 3 of the License.",
    "as published by the Free Software Foundation; version 2 of the License.",
    "as published by the Free Software Foundation, version 3.",
    "as published by the Free Software Foundation; version 2.",
    "version 2 as published by the Free Software Foundation.",
    "as published by the Free Software Foundation;",
)

CC_LICENSES = {
    "CC-BY": ("Attribution",),
    "CC-BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "CC-BY-NC": ("Attribution-NonCommercial", "Attribution-Noncommercial"),
    "CC-BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "CC-BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    "CC-BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"),
}
CC_STATEMENTS = tuple(
    f"{subject} under {article} Creative Commons {{}} 4.0 {edition}License."
    for subject in ("This work is licensed", "Text is available", "Content is available")
    for article in ("a", "the") for edition in ("International ", "Unported ", "Generic ", "")
)

GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document
under the terms of the GNU Free Documentation License, Version 1.3
or any later version published by the Free Software Foundation;"""

# Licence and the text of a notice that states it.
NOTICES = (
    ("GFDL", GFDL_NOTICE),
    ("Apache", APACHE_NOTICE),
    ("Apache", APACHE_OPENING),
    ("MPL", MPL_NOTICE),
    ("MPL", MPL_OPENING),
    *(
        (license_name, opening + GNU_GRANT.format(title) + version)
        for license_name, titles in GNU_LICENSES.items() for title in titles
        for opening in GNU_OPENINGS for version in GNU_VERSIONS
    ),
    *(
        (license_name, statement.format(title))
        for license_name, titles in CC_LICENSES.items() for title in titles for statement in CC_STATEMENTS
    ),
    *((license_name, f"This work is licensed under {license_name.replace('CC-', 'CC ')} 4.0.") for license_name in CC_LICENSES),
    ("CC0", "This work is marked with CC0 1.0 Universal."),
    ("CC0", "This work is marked with CC0 1.0."),
)

# Every statement above has one of these, so other texts need no closer look.
SIGNAL_WORDS = r"(?i)licen[sc]e|permission|redistribut|cc0|unencumbered"
