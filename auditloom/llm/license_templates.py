"""License detection templates: names, standard notices and the texts of short licenses.

Each entry is a (label, template) pair. See `licenses.compile_template` for the template syntax.
"""

# A name alone identifies a license family, but not its version or whether it applies.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: <number:0-1> Redistributions of source code must retain the [above] copyright
    notice, this list of conditions and the following disclaimer. <number:0-1> Redistributions in binary form must
    reproduce the [above] copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
"""

TEXTS = (
    (
        "mit-text",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <work:1-10> to deal in
        the <work:1-2> without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the <work:1-2>, and to permit persons to whom the
        <work:1-2> is|are furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [(including the next paragraph)] shall be included in all copies or substantial
        portions""",
    ),
    (
        "bsd-2-clause",
        _BSD_CONDITIONS + 'THIS SOFTWARE IS PROVIDED [BY <holder:1-12>] "AS IS"',
    ),
    (
        "bsd-3-clause",
        _BSD_CONDITIONS
        + """<number:0-1> Neither the name|names of <holder:1-12> nor the names of its|their contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Maps each GNU license label to its title and published versions.
_GNU = {
    "gpl": ("", ("2", "3")),
    "lgpl": ("Lesser|Library", ("2.1", "3")),
    "agpl": ("Affero", ("3",)),
}

# Full names of the Creative Commons terms, and the licenses that combine them.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives|NoDerivs",
}
_CC_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

NOTICES = (
    (
        "mit-notice",
        "licensed|released|distributed|available under [the terms of] the MIT License|Licence",
    ),
    ("apache-2.0", "Apache [Software] License|Licence, [Version] 2|v2.0"),
    ("mpl-2.0", "Mozilla Public License|Licence, [Version|v.] 2|v2.0"),
    ("cc0-1.0", "CC0 1.0"),
    ("all-rights-reserved", "[Copyright <years and holder:1-12>] All rights reserved."),
    *(
        (
            f"{label}-{float(version)}",
            f"""GNU {title} General Public License|Licence [as published by the Free Software Foundation; [either]]
            [version] {version[0]}|v{version}""",
        )
        for label, (title, versions) in _GNU.items()
        for version in versions
    ),
    *(
        (f"cc-{terms}-{version}", f"{name} {version}")
        for terms in _CC_LICENCES
        for name in (
            f"CC {terms}",
            " ".join(["Creative Commons", *map(_CC_TERMS.get, terms.split("-"))]),
        )
        for version in ("2.0", "3.0", "4.0")
    ),
)

ALL = NAMES + NOTICES + TEXTS
