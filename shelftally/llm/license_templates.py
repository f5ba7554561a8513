"""License text templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text, its label, and the minimum similarity for a span to match; 1 requires an exact word match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Unversioned names of four license families.
LICENSE_NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Short names of license versions and variants, plus the "all rights reserved" statement.
LICENSE_VARIANTS = (
    Template("agpl", "gnu affero general public license"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("apache-2.0", "apache license, version 2.0"),
    Template("cc-by-nc", "cc by-nc"),
    Template("cc-by-nd", "cc by-nd"),
    Template("cc-by-sa", "cc by-sa"),
    Template("cc0", "cc0 1.0 universal"),
    Template("gpl-2.0", "gnu general public license, version 2"),
    Template("gpl-3.0", "gnu general public license, version 3"),
    Template("lgpl", "gnu lesser general public license"),
)

# Opening text of the standard notices that these licenses ask their users to include.
LICENSE_NOTICES = (
    Template(
        "apache-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.75,
    ),
    Template(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        0.75,
    ),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
        0.75,
    ),
    Template(
        "isc-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.75,
    ),
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        0.75,
    ),
    Template(
        "mpl-notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        0.75,
    ),
    Template(
        "unlicense-notice",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.75,
    ),
)

DEFAULT_TEMPLATES = LICENSE_NAMES + LICENSE_VARIANTS + LICENSE_NOTICES
