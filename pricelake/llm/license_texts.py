"""License texts and notices that are detected by default, with their SPDX identifiers."""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

MIT = f"""{_MIT_GRANT}
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_2_CLAUSE = _BSD_CONDITIONS + _BSD_DISCLAIMER
BSD_3_CLAUSE = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

APACHE_HEADER = f"""{_APACHE_GRANT}
    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# Identifier, name and version of each GNU license.
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# License names as they appear in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("Unlicense", "the Unlicense"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"{spdx_id}-only", f"the {name}, version {version}")
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"{spdx_id}-or-later", f"the {name}, version {version} or later")
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-{version}", f"CC {terms} {version}")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
]
_NOTICE_OPENINGS = ["", "This work is ", "This project is ", "This software is "]
_NOTICE_VERBS = ["licensed", "released", "distributed"]

_FULL_LICENSES = [
    ("MIT", "MIT License", MIT),
    ("BSD-2-Clause", "BSD 2-Clause License", BSD_2_CLAUSE),
    ("BSD-3-Clause", "BSD 3-Clause License", BSD_3_CLAUSE),
    ("ISC", "ISC License", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", "BSD Zero Clause License", _ISC_GRANT + _ISC_DISCLAIMER),
]

KNOWN_TEXTS = [
    *(
        (spdx_id, heading + text)
        for spdx_id, title, text in _FULL_LICENSES
        for heading in (
            "",
            title,
            f"The {title}",
            f"{title} ({spdx_id})",
            f"The {title} ({spdx_id})",
        )
    ),
    ("MIT", _MIT_GRANT),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", _APACHE_GRANT),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (
            f"{spdx_id}-or-later",
            _GNU_GRANT.format(work=work, name=name, version=version),
        )
        for spdx_id, name, version in _GNU_LICENSES
        for work in ("program", "library")
    ),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, _ in _LICENSE_NAMES
    ),
    *(
        (spdx_id, f"{prefix}{verb} under {name}.")
        for spdx_id, name in _LICENSE_NAMES
        for prefix in _NOTICE_OPENINGS
        for verb in _NOTICE_VERBS
    ),
]
