"""Wording of common licenses as templates.

Wording in square brackets may be missing. A name in angle brackets stands for up to
20 words of any kind, such as a list of copyright holders. Case and punctuation don't matter.
"""

# How texts name a license in passing.
NAMES = {
    "mit": ["MIT License"],
    "apache": ["Apache License"],
    "gpl": ["General Public License"],
}

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted [(subject to the
limitations in the disclaimer below)] provided that the following conditions are met: [1.] Redistributions of source
code must retain the above copyright notice, this list of conditions and the following disclaimer. [2.] Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
[3.] Neither the name of <the holder> nor the names of <its> contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY <the holders> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<the holders> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

TEXTS = {
    "mit": [
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL <the holders> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.
        """
    ],
    "isc": [
        """
        Permission to use, copy, modify, [and] [/or] distribute this software [and its documentation] for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <the author> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <the author> BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
        """
    ],
    "bsd-2-clause": [_BSD_START + _BSD_END],
    "bsd-3-clause": [_BSD_START + _BSD_NAMES + _BSD_END],
    "apache-2.0": [
        """
        Licensed under the Apache License, Version 2.0 [(the "License"); you may not use <this file> except in compliance
        with the License. You may obtain a copy of the License at <the address> Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.]
        """,
        "Apache License Version 2.0, January 2004 [http://www.apache.org/licenses/]",
    ],
    "mpl-2.0": [
        """
        subject to the terms of the Mozilla Public License, v. 2.0. [If a copy of the MPL was not distributed with this
        file, You can obtain one at]
        """,
        "Mozilla Public License Version 2.0",
    ],
    "psf-2.0": ["Python Software Foundation License Version 2"],
    "unlicense": [
        """
        This is free and unencumbered software released into the public domain. [Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.]
        """
    ],
    "zlib": [
        """
        This software is provided 'as-is', without any express or implied warranty. In no event will <the authors> be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions
        """
    ],
}

for _version in ("2.0", "3.0"):
    for _label, _name in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero ")):
        TEXTS[f"{_label}-{_version}"] = [
            f"GNU {_name}General Public License [as published by the Free Software Foundation] [; either] version "
            f"{_version[0]} [of the License] [, or (at your option) any later version]"
        ]

_TERMS = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
for _terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    for _version in ("3.0", "4.0"):
        _long = "-".join(_TERMS[_term] for _term in _terms.split("-"))
        TEXTS[f"cc-{_terms}-{_version}"] = [
            f"CC {_terms} {_version}",
            f"Creative Commons {_long} {_version} [International] [Unported] [License]",
        ]
