"""Generate small tables of edge-case test data.

All people, results and corrupted text are synthetic. Values are drawn from short lists
so that ties, duplicates and skewed keys are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from chartmill.schemas import RESOURCE_KINDS

_VALID_DATES = [
    f"2024-{month:02}-{day:02}"
    for month in (1, 2, 3, 6, 12)
    for day in (1, 2, 3, 15, 29)
] + ["2025-01-01"]
_INVALID_DATES = [
    None,
    "",
    "2024",
    "2024-02",
    "2024-13",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-0",
    "03/14/2024",
    "not stated",
]
_RAW_DATES = [
    "2024-03-05T23:30:00-05:00",
    "2024-3-5T1:02:03.250Z",
    "2024-3-5T25:00:00",
    "2024-2-30",
    "05.03.2024",
    ".5",
    "2024-03-05T10:00",
]
_PATIENT_IDS = ["heavy"] * 7 + [
    "p1",
    "p2",
    "p3",
    "p4",
    "p5",
    "p6",
    "P1",
    "p1 ",
    "",
    "Group/7",
    None,
]
_REFERENCES = ["Patient/heavy"] * 4 + [
    "Patient/",
    " Patient/p1\t",
    "PatPatient/ient/p2",
    "http://x/Patient/p3",
    " ",
    "",
]
_LABELS = ["Pulse"] * 6 + [
    "pulse",
    "Pulse ",
    "",
    None,
    "VÃ©lorin",
    "VÃ\x83Â©lorin",
    'A, "B"\r\nC',
    "Ｚ",
    "😀",
    "#1\\",
]
_UNITS = ["/min"] * 5 + ["mg", "", None]
_VALUES = [
    None,
    -0.0,
    0.0,
    1.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    5.0,
    5.0,
    6.25,
    7.0,
    7.5,
    8.0,
    9.0,
    9.0000001,
    123456.789,
]
_QUANTITIES = [
    5,
    9,
    7.25,
    -1,
    1e3,
    "10",
    " 4.5\xa0",
    "1e1",
    "<5.0",
    "5,5",
    "NaN",
    "Infinity",
    "1.5d",
    "",
    True,
    None,
]
_CLASSES = ["IMP"] * 4 + ["AMB", "AMB", "EMER", "imp", "IMP ", "unknown"]
_STATUSES = ["active"] * 5 + ["completed", "cancelled", "stopped", "", "Active "]
_NAMES = ["Ann Lee"] * 4 + [
    "ANN LEE",
    "An Lee",
    "A Lee",
    "Anne Lee",
    "Anne Le",
    "Ann Leé",
    "Nan Lee",
    "😀 Lee",
    "Unknown",
    "",
    "x",
]
_MALFORMED_VALUES = [None, [], {}, "", "text", 7, [None], [[]], ["text"], [{}, 7]]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten snapshot tables, keyed by table name."""
    generator = _RecordGenerator(seed)
    return {
        "patients": generator.stored("patient_id", "p", 90, generator.patient)
        + [{**generator.patient(), "patient_id": "heavy"}],
        "observations": generator.stored(
            "observation_id", "o", 900, generator.observation
        ),
        "medications": generator.stored(
            "medication_id", "m", 300, generator.medication
        ),
        "encounters": generator.stored("encounter_id", "e", 300, generator.encounter),
        "run_log": [
            generator.log_row(run_id) for run_id in generator.sample(range(1000), 150)
        ],
        "bundle_pages": generator.pages(120),
        **{
            kind.raw_table: generator.raw_resources(kind.resource_type, 200)
            for kind in RESOURCE_KINDS
        },
    }


class _RecordGenerator(Random):
    def stored(self, key_column: str, prefix: str, count: int, make_row) -> list[dict]:
        rows = [
            {**make_row(), key_column: f"{prefix}{i}", "loaded_at": self.moment(400)}
            for i in range(count)
        ]
        null_key_rows = [
            {**row, key_column: None} for row in self.sample(rows, count // 20)
        ]
        return rows + null_key_rows * 2

    def moment(self, days: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(
            days=self.randrange(days), hours=self.choice([0, 23])
        )

    def day(self) -> str | None:
        return self.choice(
            self.choice(
                [
                    _VALID_DATES,
                    _VALID_DATES,
                    _VALID_DATES,
                    _VALID_DATES[:1],
                    _INVALID_DATES,
                ]
            )
        )

    def pick(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def patient(self) -> dict:
        address_choices = dict.fromkeys(
            ["country", "state", "city"], ["A", "B", "", None]
        )
        birth_dates = ["1900-01-01"] * 9 + [
            "2008-01-01",
            "2007",
            "1990",
            "1989-12",
            "1970",
            "1969",
            "2030",
            " -12",
            *_INVALID_DATES,
        ]
        return self.pick(
            full_name=_NAMES,
            gender=["female", "male", "", "unknown"],
            birth_date=birth_dates,
            **address_choices,
        )

    def observation(self) -> dict:
        return {
            **self.pick(
                patient_id=_PATIENT_IDS,
                status=["final", None],
                category=["lab", "", None],
            ),
            **self.pick(
                code=["c1", "c1", "c2", "", None],
                display=_LABELS,
                value=_VALUES,
                unit=_UNITS,
            ),
            **self.pick(
                reference_low=[5.0, 7.0, 10.0, None], reference_high=[9.0, 7.0, None]
            ),
            "effective_date": self.day(),
        }

    def medication(self) -> dict:
        names = _LABELS + [f"Drug {i}" for i in range(22)]
        return {
            **self.pick(
                patient_id=_PATIENT_IDS,
                status=_STATUSES,
                medication_name=names,
                dose_value=_VALUES,
            ),
            **self.pick(
                dose_unit=_UNITS,
                route=["oral", "", "topical", None],
                frequency=["1-0-1", "", None],
            ),
            "authored_on": self.day(),
        }

    def encounter(self) -> dict:
        start_date = self.day()
        end_dates = (
            _VALID_DATES[_VALID_DATES.index(start_date) :][:2]
            if start_date in _VALID_DATES
            else _VALID_DATES
        )
        return {
            **self.pick(
                patient_id=_PATIENT_IDS,
                status=["finished"],
                type=_LABELS,
                provider=_LABELS,
                location=_UNITS,
            ),
            "class": self.choice(_CLASSES),
            "start_date": start_date,
            "end_date": self.choice(
                self.choice([end_dates] * 8 + [_VALID_DATES[:1], _INVALID_DATES])
            ),
        }

    def log_row(self, run_id: int) -> dict:
        counts = self.pick(records_extracted=[0, 100], records_loaded=[0, 7])
        outcome = self.pick(
            resource=["observations", "patients", "Patients"],
            status=["success", "Success", "failed: x"],
        )
        return {"run_id": run_id, "run_at": self.moment(20), **counts, **outcome}

    def raw_resources(self, resource_type: str, count: int) -> list[dict]:
        rows = [
            {
                "arrival_id": arrival_id,
                "fetched_at": self.moment(5),
                "resource": self.text(self.resource(resource_type)),
            }
            for arrival_id in self.sample(range(-50, 1000), count)
        ]
        return rows + self.choices(rows, k=count // 4) + rows[:1] * 20

    def pages(self, count: int) -> list[dict]:
        resource_types = [kind.resource_type for kind in RESOURCE_KINDS] * 3 + [
            "Condition",
            "patient",
            "",
        ]
        pages = []
        for page_id in self.sample(range(-50, 1000), count):
            resource_type, page_index = self.choice(resource_types), self.randrange(5)
            next_url = self.choice([f"u{page_index + 1}"] * 4 + ["u0", None])
            links = [
                None,
                {"relation": "Next", "url": "u9"},
                *({"relation": "next", "url": url} for url in (next_url, "u9")),
            ]
            entries = [
                {"resource": self.resource(resource_type)}
                for _ in range(self.randrange(12))
            ]
            body = {
                "link": links,
                "entry": self.sample(entries + [None, {}], len(entries) + 2),
            }
            if self.random() < 0.15:
                body[self.choice(list(body))] = self.choice(_MALFORMED_VALUES)
            page = {
                "page_id": page_id,
                "fetch_id": self.randrange(20),
                "url": f"u{page_index}",
                "body": self.text(body),
            }
            pages.append({**page, "resource_type": resource_type})
        return pages

    def text(self, value) -> str | None:
        """Serialize a value to JSON, corrupting the output about 10% of the time."""
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        corrupted = [
            None,
            "",
            text[: len(text) // 2],
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            f"[{text}]",
            "{'id': 1}",
        ]
        return (
            self.choice(corrupted)
            if self.random() < 0.1
            else f"{self.choice(['', ' '])}{text}\n"
        )

    def resource(self, resource_type: str):
        prefix = resource_type[:1].lower()
        ids = (
            ["again"] * 5
            + [f"{prefix}{self.randrange(20)}"] * 3
            + [f"new{self.randrange(60)}"] * 8
            + [None, "", 17]
        )
        header = self.pick(
            resourceType=[resource_type] * 12
            + [None, "OperationOutcome", resource_type.lower()],
            id=ids,
        )
        resource = {
            **header,
            "unread": [[{}], 1],
            **self.bend(self.fields(resource_type)),
        }
        non_object_values = [None, "withheld", 7, [resource], json.dumps(resource)]
        return self.choice(non_object_values) if self.random() < 0.05 else resource

    def bend(self, fields: dict) -> dict:
        """Randomly replace a small fraction of nested arrays and objects with malformed values."""

        def maybe_corrupt(value):
            if isinstance(value, dict | list) and self.random() < 0.025:
                return self.choice(_MALFORMED_VALUES)
            if isinstance(value, list):
                return [maybe_corrupt(element) for element in value]
            return self.bend(value) if isinstance(value, dict) else value

        return {name: maybe_corrupt(value) for name, value in fields.items()}

    def fields(self, resource_type: str) -> dict:
        def make_date() -> str | None:
            return self.choice([self.day(), self.choice(_RAW_DATES)])

        def make_concept() -> dict:
            return {
                "text": self.choice(_LABELS),
                "coding": [self.pick(code=_UNITS, display=_LABELS) for _ in range(2)],
            }

        def make_quantity() -> dict:
            return self.pick(value=_QUANTITIES, unit=_UNITS)

        event_fields = {
            "subject": self.pick(reference=_REFERENCES),
            **self.pick(status=[*_STATUSES, None, {"a": [1]}]),
        }
        fields_by_type = {
            "Patient": {
                "name": [
                    {
                        "given": self.choices([*_LABELS, "　"], k=2),
                        **self.pick(family=[*_NAMES, None]),
                    },
                    {},
                ],
                "birthDate": make_date(),
                "address": [self.pick(city=_LABELS, state=_LABELS, country=_LABELS)],
                "maritalStatus": make_concept(),
                "communication": [{"language": make_concept()}],
                **self.pick(gender=["female", "\tMALE\xa0", "", None]),
            },
            "Observation": {
                "category": [make_concept()],
                "code": make_concept(),
                "effectiveDateTime": make_date(),
                "valueQuantity": make_quantity(),
                "referenceRange": [{"low": make_quantity(), "high": make_quantity()}],
                **event_fields,
            },
            "MedicationRequest": {
                "intent": "order",
                "authoredOn": make_date(),
                "medicationCodeableConcept": make_concept(),
                "dosageInstruction": [
                    {
                        "text": "1-0-1",
                        "route": make_concept(),
                        "doseAndRate": [{"doseQuantity": make_quantity()}],
                    }
                ],
                **event_fields,
            },
            "Encounter": {
                "class": self.pick(code=[*_CLASSES, "", None]),
                "type": [make_concept()],
                "period": {"start": make_date(), "end": make_date()},
                "participant": [{"individual": self.pick(display=_LABELS)}],
                "reasonCode": [make_concept()],
                "location": [{"location": self.pick(display=_LABELS)}],
                **event_fields,
            },
        }
        return fields_by_type.get(resource_type, {})
