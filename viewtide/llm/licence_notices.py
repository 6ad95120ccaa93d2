"""Wording of common licence notices, as their authors ask users to quote it."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """``text`` announces the licence ``label``; no copy of it lacks a key phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence by themselves, and its label.
PHRASES = {
    "under the MIT license": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program
is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

NOTICES = (
    Notice("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
        be included in all copies or substantial portions of the Software.""",
        ("Permission is hereby granted, free of charge", "this permission notice shall be included")),
    Notice("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee is hereby granted",)),
    Notice("bsd-2-clause", _BSD, ("Redistribution and use in source and binary forms", "Redistributions in binary form must reproduce")),
    Notice("bsd-3-clause", _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
        ("Redistribution and use in source and binary forms", "endorse or promote products derived from this software")),
    Notice("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied.""", ("Apache License, Version 2.0", "in compliance with the License")),
    Notice("gpl-2", "GNU General Public License, version 2", ("GNU General Public License, version 2",)),
    Notice("gpl-3", "GNU General Public License, version 3", ("GNU General Public License, version 3",)),
    Notice("gpl-2", _GNU.format(name="General Public License", version=2), ("GNU General Public License", "either version 2 of the License")),
    Notice("gpl-3", _GNU.format(name="General Public License", version=3), ("GNU General Public License", "either version 3 of the License")),
    Notice("lgpl-3", _GNU.format(name="Lesser General Public License", version=3),
        ("GNU Lesser General Public License", "either version 3 of the License")),
    Notice("agpl-3", _GNU.format(name="Affero General Public License", version=3),
        ("GNU Affero General Public License", "either version 3 of the License")),
    Notice("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""", ("Mozilla Public License, v. 2.0",)),
    Notice("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
        including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions""",
        ("to alter it and redistribute it freely",)),
    Notice("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.""", ("free and unencumbered software released into the public domain",)),
    Notice("cc-by-4", "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0 International",)),
    Notice("cc-by-sa-4", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("Creative Commons Attribution-ShareAlike 4.0 International",)),
)
