"""FHIR Bundle pages for a small test clinic. All people, results and mis-encoded names are synthetic."""

from pathlib import Path

from tests.building import make_bundle, write_landing_page


def make_glucose_observation(
    value, unit: str = "mg/dL", low=None, high=None, **fields
) -> dict:
    return {
        "resourceType": "Observation",
        "code": {"text": "Glucose"},
        "valueQuantity": {"value": value, "unit": unit},
        "referenceRange": [{"low": {"value": low}, "high": {"value": high}}],
        **fields,
    }


PATIENTS = [
    {
        "id": "p1",
        "name": [{"given": ["JosÃ©", "Luis"], "family": "Ruiz"}, {"family": "Ignored"}],
        "gender": " Male ",
        "birthDate": "1990-12-31",
        "address": [{"city": "Austin", "state": "TX", "country": "US"}],
        "maritalStatus": {"text": "Married"},
        "communication": [{"language": {"text": "Spanish"}}],
    },
    {"id": "p2", "name": []},
    {"id": "p3", "name": [{"family": "李"}], "gender": "female", "birthDate": "2008"},
    {
        "id": "p4",
        "name": [{"given": ["Ana"]}],
        "gender": "female",
        "birthDate": "1970-06",
    },
    {
        "id": "p5",
        "name": [{"text": "Text Only"}],
        "gender": "female",
        "birthDate": "1969-01-01",
    },
    {"id": "p1", "gender": "other"},
]

OBSERVATIONS = [
    make_glucose_observation(
        110,
        low=70,
        high=100,
        id="o1",
        status="final",
        subject={"reference": "Patient/p1"},
        category=[{"coding": [{"code": "laboratory"}]}],
        code={"coding": [{"code": "glu", "display": "Glucose"}]},
        effectiveDateTime="2024-03-05T23:30:00.250-05:00",
    ),
    make_glucose_observation(
        100,
        low=70,
        high=100,
        id="o2",
        subject={"reference": "https://example.org/Patient/p2"},
    ),
    make_glucose_observation(
        65.5,
        low=70,
        id="o3",
        subject={"reference": "Patient/orphan"},
        code={"coding": [{"display": ""}], "text": "Glucose"},
    ),
    make_glucose_observation(
        "5.5", "mmol/L", id="o4", subject={"reference": "urn:uuid:abc"}
    ),
    {"id": "o5", "code": {"text": "Note"}, "valueString": "negative"},
]

PRESCRIPTIONS = [
    {
        "id": "m1",
        "status": " Active ",
        "intent": "order",
        "subject": {"reference": "Patient/p1"},
        "medicationCodeableConcept": {
            "coding": [{"code": "met", "display": "Metformin"}]
        },
        "authoredOn": "2024-01-02T08:00:00Z",
        "dosageInstruction": [
            {
                "text": "twice daily",
                "route": {"text": "oral"},
                "doseAndRate": [{"doseQuantity": {"value": 500, "unit": "mg"}}],
            }
        ],
    },
    {
        "id": "m2",
        "status": "completed",
        "medicationCodeableConcept": {"text": "Metformin"},
    },
    {
        "id": "m3",
        "status": "stopped",
        "medicationCodeableConcept": {"text": "Metformin"},
    },
    {
        "id": "m4",
        "status": "cancelled",
        "medicationCodeableConcept": {"text": "Aspirin"},
    },
    {"id": "m5", "medicationReference": {"reference": "Medication/9"}},
]

ENCOUNTERS = [
    {
        "id": "e1",
        "status": "finished",
        "subject": {"reference": "Patient/p1"},
        "class": {"code": "AMB"},
        "type": [{"coding": [{"display": "Check-up"}]}],
        "period": {
            "start": "2024-01-31T23:30:00-05:00",
            "end": "2024-02-01T00:15:00-05:00",
        },
        "participant": [{"individual": {"display": "Dr Example"}}],
        "reasonCode": [{"coding": [{"display": "Cough"}]}],
        "location": [{"location": {"display": "Clinic A"}}],
    },
    {
        "id": "e2",
        "status": "finished",
        "class": {"code": "IMP"},
        "period": {"start": "2024-02-10"},
    },
    {
        "id": "e3",
        "status": "",
        "class": {"code": "emer"},
        "period": {"start": "2024-02"},
    },
    {
        "id": "e4",
        "status": "finished",
        "class": {"code": "EMER"},
        "period": {"start": "2023"},
    },
    {"id": "e5"},
]


def write_clinic_pages(landing_dir: Path) -> str:
    """Write two pages per resource type. Page 9 arrives before page 10, although its file name sorts later."""
    resources_by_type = {
        "Patient": PATIENTS,
        "Observation": OBSERVATIONS,
        "MedicationRequest": PRESCRIPTIONS,
        "Encounter": ENCOUNTERS,
    }
    for resource_type, resources in resources_by_type.items():
        write_landing_page(
            landing_dir,
            resource_type,
            9,
            make_bundle(None, *resources[:3], next_url="more"),
        )
        write_landing_page(landing_dir, resource_type, 10, make_bundle(*resources[3:]))
    return str(landing_dir)
