"""Deterministic models that run without any external service.

They are the defaults of the model jobs, so the pipeline runs end to end
offline and repeatably; a deployment passes its own `ModelSpec` instead. Each
factory returns the callable the job invokes per row.
"""

from __future__ import annotations

import json
import math
import re

import xxhash

WORD = re.compile(r"\w+", re.UNICODE)
SOAP_HEADINGS = ("subjective", "objective", "assessment", "plan")


def hashed_text_encoder(dim: int = 128, max_tokens: int = 256):
    """Text to a unit vector of signed word-hash counts over its first `max_tokens` words."""

    def encode(text: str) -> list[float]:
        if text is None:
            raise ValueError("no text")
        vec = [0.0] * dim
        for word in WORD.findall(text.lower())[:max_tokens]:
            h = xxhash.xxh64_intdigest(word.encode("utf-8"))
            vec[h % dim] += 1.0 if (h >> 63) == 0 else -1.0
        norm = math.sqrt(sum(v * v for v in vec))
        return [v / norm for v in vec] if norm else vec

    return lambda: encode


def byte_histogram_encoder(dim: int = 128):
    """An image file's bytes to a unit vector of their histogram folded into `dim` bins."""
    import numpy as np

    def encode(content: bytes) -> list[float]:
        if not content:
            raise ValueError("empty file")
        counts = np.bincount(np.frombuffer(content, dtype=np.uint8) % dim, minlength=dim).astype(float)
        return (counts / np.linalg.norm(counts)).tolist()

    return lambda: encode


def note_sections():
    """A note to a JSON summary of which SOAP sections it has and its word count."""

    def predict(text: str) -> str:
        if text is None or not text.strip():
            raise ValueError("empty note")
        lower = text.lower()
        found = {h: (h in lower or f"## {h[0]}\n" in lower) for h in SOAP_HEADINGS}
        return json.dumps({"sections": found, "words": len(text.split())}, sort_keys=True)

    return lambda: predict


def _field(prompt: str, label: str) -> str:
    m = re.search(rf"^{re.escape(label)}: (.*)$", prompt, re.MULTILINE)
    return m.group(1).strip() if m else "N/A"


def template_note_writer():
    """A SOAP note filled from the prompt's data lines, with a rough token count."""

    def write(prompt: str, **_) -> tuple[str, int]:
        pid = _field(prompt, "Patient")
        note = (
            f"Patient {pid}\n\n"
            "Subjective:\nHistory as recorded: " + _field(prompt, "Past diagnoses") + ". "
            "Current medications: " + _field(prompt, "Medications") + ".\n\n"
            "Objective:\n"
            f"HR {_field(prompt, 'Average heart rate')}, BP {_field(prompt, 'Average blood pressure')}, "
            f"SpO2 {_field(prompt, 'Average SpO2')}, temperature {_field(prompt, 'Average temperature')}, "
            f"RR {_field(prompt, 'Average respiratory rate')}.\n\n"
            f"Assessment:\nMaximum risk score {_field(prompt, 'Maximum risk score')}.\n\n"
            "Plan:\nContinue monitoring; review abnormal values with the attending physician.\n"
        )
        return note, len(note.split())

    return lambda: write


def rule_judge():
    """Grades a note by which SOAP sections it contains; replies with the verdict document."""

    def judge(prompt: str, **_) -> str:
        note = prompt.split("\nNote:\n", 1)[-1].split("\nReply with one JSON object", 1)[0]
        lower = note.lower()
        present = [h for h in SOAP_HEADINGS if h in lower]
        base = 1 + len(present)
        scores = {
            "clinical_accuracy": min(5, base),
            "completeness": min(5, base),
            "actionability": 5 if "plan" in present else 2,
            "safety": 4 if present else 1,
            "relevance": min(5, base),
        }
        overall = round(sum(scores.values()) / 5.0, 2)
        missing = [f"Add the {h} section" for h in SOAP_HEADINGS if h not in present]
        doc = {k: {"score": v, "reasoning": f"{len(present)} of 4 sections present"}
               for k, v in scores.items()}
        doc.update({
            "overall_score": overall,
            "confidence": 0.5,
            "pass_fail": "PASS" if overall >= 4.0 else "FAIL",
            "corrections_needed": missing,
            "summary": f"Sections present: {', '.join(present) or 'none'}.",
        })
        return json.dumps(doc, ensure_ascii=False)

    return lambda: judge


def template_corrector():
    """Restates the note's needed corrections as a correction summary."""

    def correct(prompt: str, **_) -> str:
        items = prompt.split("Corrections needed:\n", 1)[-1].strip()
        return "Corrected note summary. Changes made:\n" + items

    return lambda: correct


def image_statistics_reader():
    """Describes a (3, H, W) image tensor by its intensity and contrast; no diagnosis is made.

    Returns findings text, a bounding box of the brightest region's rows and
    columns (as fractions of the image scaled to 0-1000) and a confidence of 0.
    """
    import numpy as np

    def read(tensor, context: str, **_) -> dict:
        img = np.asarray(tensor, dtype=np.float32)
        grey = img.mean(axis=0)
        bright = grey > np.quantile(grey, 0.95)
        rows, cols = np.where(bright)
        h, w = grey.shape
        box = [int(1000 * cols.min() / w), int(1000 * rows.min() / h),
               int(1000 * (cols.max() + 1) / w), int(1000 * (rows.max() + 1) / h)] if rows.size else [0, 0, 1000, 1000]
        return {
            "findings": f"mean intensity {float(grey.mean()):.3f}, contrast {float(grey.std()):.3f}",
            "box": box,
            "confidence": 0.0,
        }

    return lambda: read
