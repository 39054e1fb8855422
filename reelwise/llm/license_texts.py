"""Built-in license catalog keyed by SPDX identifier: full texts for short licenses and digests for long ones."""

from __future__ import annotations

# Published texts of short licenses, and the standard header notices of longer ones.
_MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_MIT_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS")}"""
_UNLICENSE = f"""
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.
{_MIT_WARRANTY.format("AUTHORS")}
For more information, please refer to <https://unlicense.org/>
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_AUTHOR_CLAUSE = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_TEXTS = {
    "0BSD": _ISC.format(""),
    "AGPL-3.0-or-later": _GNU_NOTICE.format("Affero General", 3),
    "Apache-2.0": _APACHE_NOTICE,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GNU_NOTICE.format("General", 2),
    "GPL-3.0-or-later": _GNU_NOTICE.format("General", 3),
    "ISC": _ISC.format(_ISC_CONDITION),
    "LGPL-3.0-or-later": _GNU_NOTICE.format("Lesser General", 3),
    "MIT": MIT,
    "MPL-2.0": _MOZILLA_NOTICE,
    "Unlicense": _UNLICENSE,
    "Zlib": _ZLIB,
}

# Canonical SHA-256 digests of the published texts of long licenses. Where a license has several, the later ones omit
# the "how to apply" appendix. Recompute these whenever the canonicalization changes.
LICENSE_BY_DIGEST = {
    "9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3": "Apache-2.0",
    "e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5": "Apache-2.0",
    "7c883dc079800105a25b2e1d7bc153450aa6f295ef1ab11d100c64ac9336bbf6": "Apache-2.0",
    "b957a9eaec1e1099a1bd5608d0feda9339117271a9fc102abbc97540c1e790e7": "Artistic-1.0-Perl",
    "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a": "CC0-1.0",
    "841188def15254dcceb507df71aa750caca0246b7183d42ed795069211ae4000": "GFDL-1.2-only",
    "bcea486508fbf96b3b475e252765c55517c226acf19898785425506be6025ad5": "GFDL-1.3-only",
    "ea017abaec7b9477f674baad169c664fab7fd2acbd371ea8fa97acc9dea0ca81": "GPL-1.0-only",
    "baf53e1636a78dd34d07571d88f35aeab1e17008db28a7d6fde60313fdb5670c": "GPL-1.0-only",
    "d2be94ba95883abd38fe7eea1febdcb57d57a5cdc2778990d8a4f55d52366ac8": "GPL-2.0-only",
    "1de42fc9a1ccf19184cadcf8384afc6358f00854697abbfec5a29a8860e5d7a1": "GPL-2.0-only",
    "9e9e5510eaee48b97e61778eb314cab34e602482df3e76432cc2f069b3710e81": "GPL-3.0-only",
    "3c224e5488a88af697271216b752d42d3b6c58e21f3ffbc0f3189ddb7e9779ba": "GPL-3.0-only",
    "02899523f8e5a61e7460ae885732cdf00d853d0a5cd3092bde353cac9e8f4956": "LGPL-2.0-only",
    "1bcfb9f5427f7925248939ce5df4b81f7bdc96a2cb2188b6bc14a72953191bb1": "LGPL-2.0-only",
    "efe88b12c5491bfde66927c6b595fb34173ac9713fa8e2a4f8537d46f5d24629": "LGPL-2.1-only",
    "0c853e8534174c4ae5dd14d667669e789676f8270c8b068b6c9c7e488b55c37e": "LGPL-2.1-only",
    "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59": "LGPL-3.0-only",
    "aeca3b8a75ffa582900f387f98e4010bc42579c7a8f1701629e6d111dc07c93f": "MPL-1.1",
    "38bce8eda0760db1fee86f8a8e4e2ee4320d1a1f9a228eaf1934c8cc399b2995": "MPL-2.0",
}

# Common names for each license, in addition to its SPDX identifier.
_LICENSE_ALIASES = {
    "0BSD": ["BSD Zero Clause"],
    "AGPL-3.0-only": ["AGPL-3.0", "AGPLv3", "GNU Affero General Public License v3.0"],
    "Apache-2.0": [
        "Apache License 2.0",
        "Apache License, Version 2.0",
        'Apache License, Version 2.0 (the "License")',
    ],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GPL-2.0",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License version 2",
    ],
    "GPL-3.0-only": [
        "GPL-3.0",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License version 3",
    ],
    "LGPL-3.0-only": ["LGPL-3.0", "LGPLv3", "GNU Lesser General Public License v3.0"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
}
# Common prefixes that precede the license name in a one-line license statement.
_STATEMENT_PREFIXES = [
    "SPDX-License-Identifier:",
    "License:",
    "Available under",
    "Distributed under",
    "Distributed under the terms of",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def list_license_variants() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for each text with and without a title, plus the one-line statements."""
    variants = [*_TEXTS.items(), (ALL_RIGHTS_RESERVED, "All rights reserved.")]
    variants.append(("BSD-3-Clause", _BSD.format(_BSD_AUTHOR_CLAUSE)))
    for license_id in sorted(_TEXTS | _LICENSE_ALIASES):
        names = [license_id, *_LICENSE_ALIASES.get(license_id, ())]
        for title in (
            f"{article}{name}{suffix}"
            for name in names
            for article in ("", "a ", "the ")
            for suffix in ("", " License")
        ):
            variants += [
                (license_id, f"{prefix} {title}") for prefix in _STATEMENT_PREFIXES
            ]
            if license_id in _TEXTS:
                variants.append((license_id, f"{title}\n{_TEXTS[license_id]}"))
    return variants
