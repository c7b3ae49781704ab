"""Built-in license texts and notices, keyed by SPDX identifier.

The texts are those published by the license stewards. To detect less common licenses, pass a custom
DataFrame to ``scan_licenses``, for example one from ``read_license_folder``.
"""

from __future__ import annotations

from collections.abc import Iterator

_MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_MIT_WARRANTY}"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""

BSD_ZERO_CLAUSE = f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
   the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
   the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_TWO_CLAUSE = _BSD_CONDITIONS + _BSD_WARRANTY
BSD_THREE_CLAUSE = _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_WARRANTY

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_TEXTS = {
    "0BSD": BSD_ZERO_CLAUSE,
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_TWO_CLAUSE,
    "BSD-3-Clause": BSD_THREE_CLAUSE,
    "GPL-2.0-or-later": GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": GPL_HEADER.format(version=3),
    "ISC": ISC,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
}

# Precomputed ``scan_licenses`` digests of the published texts of long licenses, with and without an appendix.
_LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"],
    "GFDL-1.2-only": [
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"
    ],
    "GFDL-1.3-only": [
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"
    ],
    "GPL-1.0-only": [
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ],
    "GPL-2.0-only": [
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    ],
    "GPL-3.0-only": [
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    ],
    "LGPL-2.0-only": [
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ],
    "LGPL-2.1-only": [
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ],
    "LGPL-3.0-only": [
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"
    ],
    "MPL-1.1": ["b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7"],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}

# License names as they appear in titles and notices.
_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GNU GPLv2",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GNU GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}

# Phrases that precede the license name in a one-line notice.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def full_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` pairs for each license, without a title and with each title variant."""
    for spdx_id, text in _TEXTS.items():
        titles = [
            article + name
            for name in _NAMES.get(spdx_id, [])
            for article in ("", "The ")
        ]
        yield from ((spdx_id, f"{title}\n{text}") for title in ["", *titles])


def long_text_digests() -> Iterator[tuple[str, str]]:
    """Return ``(spdx_id, digest)`` pairs for the long licenses."""
    return (
        (spdx_id, digest)
        for spdx_id, digests in _LONG_TEXT_DIGESTS.items()
        for digest in digests
    )


def names() -> Iterator[tuple[str, str]]:
    """Return ``(spdx_id, name)`` pairs for all known license names."""
    return ((spdx_id, name) for spdx_id, aliases in _NAMES.items() for name in aliases)


def notice_prefixes() -> list[str]:
    """Return every prefix that can precede the license name in a one-line notice."""
    return [
        f"{subject} {verb} {article} "
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for article in _NOTICE_ARTICLES
    ]
