"""Licence notices and texts to look for: name and text."""

# A notice with one of these more or less than a template is that of another licence.
VARIANTS = frozenset("""nc noncommercial commercial nd noderivs noderivatives derivatives derivative sa sharealike alike
    lesser affero""".split())
# A notice must have those of these words that its template has, and the template's numbers.
NAMES = VARIANTS | frozenset("""apache mit gnu library gpl lgpl agpl cc creative attribution mozilla mpl isc eclipse bsd boost
    zlib artistic unlicense cc0 zero european endorse advertising""".split())

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. """
_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization. """
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_COMMON = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT),
)

_TEXTS = (
    ("BSD-2-Clause", _BSD),
    ("BSD-4-Clause", _BSD + _ADVERTISING + _NO_ENDORSEMENT),
    ("MIT-0", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        must not be misrepresented; you must not claim that you wrote the original software."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
        distribute, execute, and transmit the Software, and to prepare derivative works of the Software"""),
)

_TITLES = (
    ("Apache-1.0", "Apache License, Version 1.0"), ("Apache-1.1", "Apache License, Version 1.1"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
    ("MPL-1.0", "Mozilla Public License, version 1.0"), ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EUPL-1.1", "European Union Public Licence, version 1.1"), ("EUPL-1.2", "European Union Public Licence, version 1.2"),
    ("Artistic-2.0", "Artistic License 2.0"), ("Zlib", "zlib License"), ("Unlicense", "Unlicense"),
    ("CC0-1.0", "Creative Commons Zero 1.0 Universal License"), ("CC0-1.0", "CC0 1.0"),
)


def _gnu() -> list[tuple[str, str]]:
    """Notices of the GNU licences with and without a version."""
    found = []
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1 3"),
                                  ("AGPL", "Affero ", "3")):
        title = f"GNU {kind}General Public License"
        found.append((short, f"This work is licensed under the {title}."))
        for version in versions.split():
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            found += [(name, f"This work is licensed under the {title}, version {version}."),
                      (name, f"Licensed under the {short}v{version}."), (name, f"Licensed under the {short} version {version}."),
                      (name, f"""is free software: you can redistribute it and/or modify it under the terms of the {title} as
                          published by the Free Software Foundation, either version {version} of the License, or (at your
                          option) any later version.""")]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    """Notices of all Creative Commons licences, with the spellings in use."""
    spellings = ({"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"},
                 {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivs"},
                 {"NC": "Non-Commercial", "SA": "Share Alike", "ND": "No Derivatives"})
    found = []
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for parts in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
            code = "-".join(("BY", *parts))
            titles = {"-".join(("Attribution", *(spelling[p] for p in parts))) for spelling in spellings}
            found.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            found += [(f"CC-{code}-{version}", f"licensed under a Creative Commons {title} {version} License.") for title in sorted(titles)]
    return found


TEMPLATES = (*_COMMON, *_TEXTS, *((name, f"Licensed under the {title}.") for name, title in _TITLES), *_gnu(), *_creative_commons())
