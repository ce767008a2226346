"""Passages that identify a licence: short notices, standard file headers, grants and the openings of long texts.

A licence's whole text is found by the passage that it alone holds, so what
follows (disclaimers, definitions) isn't repeated here.  Versions and variants
of one licence stand beside each other, because the nearest of them wins.
"""

from __future__ import annotations

_GNU = [("AGPL", "Affero General"), ("GPL", "General"), ("LGPL", "Lesser General")]
_GNU_VERSIONS = [("AGPL", "3"), ("GPL", "1"), ("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3")]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""


def _gnu() -> list[tuple[str, str]]:
    names = dict(_GNU)
    out = [(key, f"This work is licensed under the GNU {name} Public License.") for key, name in _GNU]
    for key, version in _GNU_VERSIONS:
        full = version if "." in version else f"{version}.0"
        name = f"GNU {names[key]} Public License"
        out += [(f"{key}-{full}", f"This work is licensed under the {name}, version {version}."),
                (f"{key}-{full}", f"you can redistribute it and/or modify it under the terms of the {name} as published by "
                                  f"the Free Software Foundation; either version {version} of the License, or (at your "
                                  "option) any later version.")]
    return out


def _creative_commons() -> list[tuple[str, str]]:
    out = []
    for key, name in _CC.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            out += [(f"CC-{key}-{version}", f"Licensed under CC {key} {version}."),
                    (f"CC-{key}-{version}", f"licensed under a Creative Commons {name} {version} {scope} License.")]
        out.append((f"CC-{key}-4.0", f"You accept and agree to be bound by the terms and conditions of this Creative Commons "
                                     f"{name} 4.0 International Public License"))
    return out


TEMPLATES = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-3-Clause", _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission."""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("CC0-1.0", """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related
        Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
        authorship and/or a database (each, a "Work")."""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-1.1", "subject to the terms of the Mozilla Public License, version 1.1."),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_gnu(),
    *_creative_commons(),
]
