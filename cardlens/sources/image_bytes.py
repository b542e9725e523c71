"""Decoding image files whose bytes are held in a table: JPEG (baseline and progressive) and PNG.

Spark's image source decodes files, not columns. Here each task decodes the files of its own rows into the layout of the
photo table, so jobs on delivered bytes and jobs on decoded photos are the same from there on.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

DECODE_ERRORS = (ValueError, LookupError, struct.error, zlib.error)
PNG_START = b"\x89PNG\r\n\x1a\n"
# Samples of a PNG pixel by colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
CODE_BITS = 16


@lru_cache
def zigzag() -> np.ndarray:
    """Places of a block's 64 coefficients in stored order: diagonal by diagonal, turning at each edge."""
    cells = [(row, column) for row in range(8) for column in range(8)]
    cells.sort(key=lambda cell: (sum(cell), cell[0] if sum(cell) % 2 else cell[1]))
    return np.array([8 * row + column for row, column in cells])


@lru_cache
def cosines() -> np.ndarray:
    """Matrix that turns eight coefficients into eight samples."""
    sample, frequency = np.mgrid[0:8, 0:8]
    return np.cos((2 * sample + 1) * frequency * np.pi / 16) * np.where(frequency == 0, np.sqrt(1 / 8), 0.5)


@lru_cache(maxsize=64)
def code_table(spec: bytes) -> list[int]:
    """For every 16 bits that may come next: the length of the code they start with times 256, plus its symbol."""
    if len(spec) != 16 + sum(spec[:16]):
        raise ValueError("a code table is cut off")
    table, symbols = [], iter(spec[16:])
    for length, count in enumerate(spec[:16], 1):
        for _ in range(count):
            table += [length << 8 | next(symbols)] * (1 << CODE_BITS - length)
    return table + [0] * ((1 << CODE_BITS) - len(table))


class BitReader:
    """Bits of one run of coded data. Past its end come zeros, and reading far beyond it fails."""

    def __init__(self, data: bytes):
        self.data, self.at, self.end = data + bytes(8), 0, 8 * len(data) + 32

    def next16(self) -> int:
        byte = self.at >> 3
        return int.from_bytes(self.data[byte : byte + 3], "big") >> 8 - (self.at & 7) & 0xFFFF

    def bits(self, count: int) -> int:
        value = self.next16() >> 16 - count
        self.at += count
        return value

    def symbol(self, table: list[int]) -> int:
        entry = table[self.next16()]
        self.at += entry >> 8
        if not entry or self.at > self.end:
            raise ValueError("coded data is damaged or cut off")
        return entry & 255

    def signed(self, size: int) -> int:
        """A number stored in ``size`` bits, whose lower half stands for negative numbers."""
        value = self.bits(size)
        return value if not size or value >> size - 1 else value - (1 << size) + 1


@dataclass
class Component:
    """One colour component of a JPEG: sampling factors, quantisation table and coefficients by block."""

    across: int
    down: int
    quantiser: int
    blocks: np.ndarray | None = None
    last_dc: int = 0


@dataclass
class Scan:
    """One pass over the blocks: which coefficients it brings, and to which bit."""

    first: int
    last: int
    refines: bool
    bit: int
    skipped: int = 0  # blocks still to come without new coefficients

    def read_block(self, reader: BitReader, component: Component, block: list[int], dc: list[int], ac: list[int]) -> None:
        """Add what the pass holds on one block; ``block`` lists coefficients in stored order."""
        if self.first == 0:
            if self.refines:
                block[0] |= reader.bits(1) << self.bit
            else:
                component.last_dc += reader.signed(reader.symbol(dc))
                block[0] = component.last_dc << self.bit
        if self.last == 0:
            return
        place = max(self.first, 1)
        if self.refines:
            self._refine(reader, block, ac, place)
        elif self.skipped:
            self.skipped -= 1
        else:
            while place <= self.last:
                zeros, size = divmod(reader.symbol(ac), 16)
                if size == 0 and zeros < 15:
                    self.skipped = (1 << zeros) - 1 + reader.bits(zeros)
                    break
                place += zeros
                if size:
                    block[place] = reader.signed(size) << self.bit
                place += 1

    def _refine(self, reader: BitReader, block: list[int], ac: list[int], place: int) -> None:
        """One more bit for coefficients that are set already, and new ones of that size between them."""
        unit = 1 << self.bit
        while place <= self.last:
            zeros, value = 64, 0
            if not self.skipped:
                zeros, size = divmod(reader.symbol(ac), 16)
                if size:
                    value = unit if reader.bits(1) else -unit
                elif zeros < 15:
                    self.skipped, zeros = (1 << zeros) + reader.bits(zeros), 64
            while place <= self.last:
                old = block[place]
                if old:
                    if reader.bits(1) and not abs(old) & unit:
                        block[place] = old + (unit if old > 0 else -unit)
                elif zeros == 0:
                    block[place] = value
                    place += 1
                    break
                else:
                    zeros -= 1
                place += 1
        self.skipped = max(0, self.skipped - 1)


def coded_runs(data: bytes, at: int) -> tuple[list[bytes], int]:
    """The coded data from ``at``, cut at its restart marks, and where the next segment starts."""
    runs, start = [], at
    while True:
        at = data.find(b"\xff", at)
        if at < 0 or at + 1 >= len(data):
            runs.append(data[start:])
            return [run.replace(b"\xff\0", b"\xff") for run in runs], len(data)
        if data[at + 1] == 0:
            at += 2
        elif 0xD0 <= data[at + 1] <= 0xD7:
            runs.append(data[start:at])
            start = at = at + 2
        else:
            runs.append(data[start:at])
            return [run.replace(b"\xff\0", b"\xff") for run in runs], at


def decode_jpeg(data: bytes) -> np.ndarray:
    """A JPEG file as ``uint8[height, width, 1 or 3]``, grey or RGB."""
    quantisers, codes, components, at = {}, {}, {}, 2
    height = width = restart = 0
    transform, scans = None, 0
    while at + 4 <= len(data):
        if data[at] != 0xFF:
            raise ValueError("no segment where one must start")
        kind = data[at + 1]
        if kind == 0xFF:
            at += 1
            continue
        if kind == 0xD9:
            break
        size = int.from_bytes(data[at + 2 : at + 4], "big")
        body, at = data[at + 4 : at + 2 + size], at + 2 + size
        if kind == 0xDB:
            while body:
                wide = body[0] >> 4
                values = np.frombuffer(body[1 : 65 + 64 * wide], ">u2" if wide else "u1")
                quantisers[body[0] & 15], body = values.astype(np.int64), body[65 + 64 * wide :]
        elif kind == 0xC4:
            while body:
                end = 17 + sum(body[1:17])
                codes[body[0]], body = code_table(body[1:end]), body[end:]
        elif kind in (0xC0, 0xC1, 0xC2):
            bits, height, width, count = struct.unpack(">BHHB", body[:6])
            if bits != 8 or not height or not width or count not in (1, 3):
                raise ValueError("this kind of JPEG is not read")
            for name, sampling, quantiser in struct.iter_unpack("BBB", body[6 : 6 + 3 * count]):
                components[name] = Component(sampling >> 4, sampling & 15, quantiser)
            if count == 1:
                components[name].across = components[name].down = 1
            most = [max(getattr(c, side) for c in components.values()) for side in ("across", "down")]
            units = -(-width // (8 * most[0])), -(-height // (8 * most[1]))
            for component in components.values():
                component.blocks = np.zeros((units[1] * component.down, units[0] * component.across, 64), np.int64)
        elif 0xC3 <= kind <= 0xCF and kind != 0xCC:
            raise ValueError("this kind of JPEG is not read")
        elif kind == 0xDD:
            restart = int.from_bytes(body[:2], "big")
        elif kind == 0xEE and body[:5] == b"Adobe":
            transform = body[11]
        elif kind == 0xDA:
            parts = [(components[body[1 + 2 * i]], body[2 + 2 * i]) for i in range(body[0])]
            first, last, bits = body[1 + 2 * body[0] : 4 + 2 * body[0]]
            runs, at = coded_runs(data, at)
            scans += 1
            _read_scan(Scan(first, last, bits >> 4 > 0, bits & 15), parts, codes, runs, restart, (width, height), most, units)
    if not scans:
        raise ValueError("the file ends before its pixels")
    planes = [_plane(component, quantisers[component.quantiser], most)[:height, :width] for component in components.values()]
    image = np.stack(planes, axis=2)
    if len(planes) == 3 and transform != 0 and bytes(components) != b"RGB":
        light, blue, red = image[:, :, 0], image[:, :, 1] - 128, image[:, :, 2] - 128
        image = np.stack([light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue], axis=2)
    return np.clip(np.rint(image), 0, 255).astype(np.uint8)


def _read_scan(scan: Scan, parts: list, codes: dict, runs: list[bytes], restart: int, size: tuple, most: list, units: tuple) -> None:
    """Read the blocks of one pass: component by component if it has several in each unit, else row by row."""
    if len(parts) == 1:
        component = parts[0][0]
        columns, rows = (-(-(-(-side * own // top)) // 8) for side, own, top in zip(size, (component.across, component.down), most))
        places = [[(*parts[0], row, column)] for row in range(rows) for column in range(columns)]
    else:
        places = [
            [(part, table, y * part.down + row, x * part.across + column) for part, table in parts for row in range(part.down) for column in range(part.across)]
            for y in range(units[1]) for x in range(units[0])
        ]
    each = restart or len(places)
    if len(runs) < -(-len(places) // each) or not runs[0]:
        raise ValueError("coded data is damaged or cut off")
    for number, run in zip(range(0, len(places), each), runs):
        reader, scan.skipped = BitReader(run), 0
        for component, _ in parts:
            component.last_dc = 0
        for unit in places[number : number + each]:
            for component, table, row, column in unit:
                block = component.blocks[row, column].tolist()
                scan.read_block(reader, component, block, codes.get(table >> 4), codes.get(16 + (table & 15)))
                component.blocks[row, column] = block


def _plane(component: Component, quantiser: np.ndarray, most: list) -> np.ndarray:
    """A component's samples from 0 to 255 at full size."""
    rows, columns, _ = component.blocks.shape
    blocks = np.zeros((rows, columns, 64))
    blocks[:, :, zigzag()] = component.blocks * quantiser
    samples = cosines() @ blocks.reshape(rows, columns, 8, 8) @ cosines().T
    plane = np.clip(np.rint(samples.transpose(0, 2, 1, 3).reshape(8 * rows, 8 * columns)) + 128, 0, 255)
    return plane.repeat(most[1] // component.down, axis=0).repeat(most[0] // component.across, axis=1)


def decode_png(data: bytes) -> np.ndarray:
    """A PNG file as ``uint8[height, width, 1, 3 or 4]``; 16-bit samples lose their lower half."""
    chunks, at = {}, 8
    while at + 8 <= len(data):
        size, kind = struct.unpack(">I4s", data[at : at + 8])
        chunks[kind] = chunks.get(kind, b"") + data[at + 8 : at + 8 + size]
        at += 12 + size
    width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    if interlaced or not height or not width:
        raise ValueError("this kind of PNG is not read")
    samples, step = PNG_SAMPLES[colour], max(1, PNG_SAMPLES[colour] * depth // 8)
    stride = -(-width * samples * depth // 8)
    raw = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, stride + 1)
    lines, above = np.zeros((height, stride), np.uint8), np.zeros(stride, np.uint8)
    for row, (kind, *line) in enumerate(raw.tolist()):
        lines[row] = above = _unfiltered(kind, line, above, step)
    if depth == 16:
        lines = lines[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(lines, axis=1)[:, : width * depth].reshape(height, width, depth)
        lines = np.packbits(bits, axis=2)[:, :, 0] >> 8 - depth
        lines = lines if colour == 3 else lines * (255 // ((1 << depth) - 1))
    if colour == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[lines]
    image = lines.reshape(height, width, samples)
    return image[:, :, :1] if colour == 4 else image


def _unfiltered(kind: int, line: list[int], above: np.ndarray, step: int) -> np.ndarray:
    """A PNG line whose bytes were stored as differences from their neighbours ``step`` back, above, or both."""
    if kind == 0:
        return np.array(line, np.uint8)
    if kind == 2:
        return np.array(line, np.uint8) + above
    if kind > 4:
        raise ValueError("no such PNG filter")
    up, done = [0] * step + above.tolist(), [0] * step
    for place, value in enumerate(line):
        left, over, corner = done[place], up[place + step], up[place]
        if kind == 1:
            guess = left
        elif kind == 3:
            guess = (left + over) // 2
        else:
            guess = min((left, over, corner), key=lambda near: abs(left + over - corner - near))
        done.append(value + guess & 255)
    return np.array(done[step:], np.uint8)


def decode_image(data: bytes) -> np.ndarray | None:
    """An image file as ``uint8[height, width, channels]`` (grey, RGB or RGB with alpha), whatever its name says; None if
    it cannot be decoded."""
    try:
        if data.startswith(PNG_START):
            return decode_png(data)
        return decode_jpeg(data) if data.startswith(b"\xff\xd8") else None
    except DECODE_ERRORS:
        return None


def decoded_files(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """The ``keep`` columns of ``files`` and each file's image in the layout of the photo table, from ``content``.

    ``height``, ``width`` and ``n_channels`` are -1 where a file cannot be decoded; colour bytes are in BGR order.
    """
    kinds = [pa.field("data", pa.binary()), *(pa.field(name, pa.int32()) for name in ("height", "width", "n_channels"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                image = decode_image(batch.column(len(keep))[row].as_py() or b"")
                if image is None:
                    values = [b"", -1, -1, -1]
                else:
                    order = [2, 1, 0, 3][: image.shape[2]] if image.shape[2] > 1 else [0]
                    values = [image[:, :, order].tobytes(), *image.shape]
                columns = [pa.array([value], field.type) for value, field in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([*(c.slice(row, 1) for c in batch.columns[: len(keep)]), *columns], [*keep, *(f.name for f in kinds)])

    rows = files.select(*keep, "content")
    types = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "content"]
    return rows.mapInArrow(run, ", ".join([*types, "data binary, height int, width int, n_channels int"]))
