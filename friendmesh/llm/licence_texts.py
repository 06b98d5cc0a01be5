"""Wording of common licences, and of the one-line notices that name them."""

import re
from importlib import resources

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Entire texts by SPDX identifier, without title and copyright lines.
LICENCE_TEXTS = {
    "MIT": _MIT_GRANT,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_END}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_END}",
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_NAME + _BSD_END,
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_NOTICE,
}

# What ends the terms of a long licence; advice on how to apply it may follow.
_TERMS_END = "END OF TERMS AND CONDITIONS"
# Copies of the older GNU licences differ in the address of the Free Software Foundation.
_FSF_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
_FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]


def long_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of the licences in ``licence_files``, in each form that copies take.

    A text may end with its terms or with the advice that follows them.
    """
    found = set()
    for file in resources.files("friendmesh.llm").joinpath("licence_files").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(_TERMS_END)
        for form in (text, terms, terms + end):
            found |= {(file.name.removesuffix(".txt"), re.sub(_FSF_ADDRESS, address, form)) for address in _FSF_ADDRESSES}
            found.add((file.name.removesuffix(".txt"), form))
    return sorted(found)


# How one-line notices put a licence's name.
NOTICE_FORMS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "Available under the {}.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This document is licensed under the {}.",
    "SPDX-License-Identifier: {}",
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Names that notices use, by SPDX identifier.
NOTICE_NAMES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC", "ISC License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0-1.0", "CC0 1.0", "Creative Commons Zero 1.0 license"],
}
for _key, _name in {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}.items():
    for _version in ["2", "2.1", "3"]:
        NOTICE_NAMES[f"{_key}-{_version}{'' if '.' in _version else '.0'}"] = [
            f"{_key}-{_version}",
            f"{_key}v{_version}",
            f"GNU {_name} Public License, version {_version}",
            f"GNU {_name} Public License v{_version}",
            f"GNU {_name} Public License version {_version}.0",
        ]
for _key, _name in _CREATIVE_COMMONS.items():
    for _version in ["3.0", "4.0"]:
        NOTICE_NAMES[f"CC-{_key}-{_version}"] = [
            f"CC {_key} {_version}",
            f"CC-{_key}-{_version}",
            f"Creative Commons {_name} {_version} license",
            f"Creative Commons {_name} {_version} International License",
        ]
