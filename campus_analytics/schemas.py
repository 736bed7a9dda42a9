"""Declarative specs of the record kinds: wire name, curated name and type.

One spec per table drives routing, CSV landing, raw reading and casting, so
that nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    wire: str
    name: str
    type: str  # one of: bigint, int, float, date, string


# Record kinds as they travel on the topic. Wire names are the JSON keys and
# the raw CSV headers; accents and spacing are part of the data format.
STUDENT = (
    Field("Matricula", "Matricula", "bigint"),
    Field("Nome", "Nome", "string"),
    Field("Sexo", "Sexo", "string"),
    Field("CPF", "CPF", "string"),
    Field("Data_Nascimento", "Data_Nascimento", "date"),
    Field("E-mail", "Email", "string"),
    Field("Endereco", "Endereco", "string"),
    Field("Telefone", "Telefone", "string"),
    Field("Curso", "Curso", "int"),
    Field("Data_Ingresso", "Data_Ingresso", "date"),
    Field("Data_Prevista_Conclusao", "Data_Prevista_Conclusao", "date"),
    Field("Data_Conclusao", "Data_Conclusao", "date"),
    Field("Status_Matricula", "Status_Matricula", "string"),
)

SUBJECT = (
    Field("Código da Disciplina", "Codigo_Disciplina", "bigint"),
    Field("Curso", "Curso", "int"),
    Field("Nome da Disciplina", "Nome_Disciplina", "string"),
    Field("Tipo", "Tipo", "string"),
    Field("Nota de Corte", "Nota_Corte", "float"),
    Field("Carga Horária Prevista", "Carga_Horaria_Prevista", "int"),
    Field("Frequência Mínima", "Frequencia_Minima", "int"),
)

ENROLMENT = (
    Field("Curso", "Curso", "int"),
    Field("Codigo da Disciplina", "Codigo_Disciplina", "bigint"),
    Field("Período", "Periodo", "date"),
    Field("Matrícula do aluno", "Matricula_Aluno", "bigint"),
    Field("Nota do aluno", "Nota_Aluno", "float"),
    Field("Frequencia do aluno", "Frequencia_Aluno", "int"),
    Field("Status", "Status", "string"),
    Field("Motivo reprovação", "Motivo_Reprovacao", "string"),
)

ACTIVITY = (
    Field("Curso", "Curso", "int"),
    Field("Codigo da Disciplina", "Codigo_Disciplina", "bigint"),
    Field("Período", "Periodo", "date"),
    Field("Matrícula do aluno", "Matricula_Aluno", "bigint"),
    Field("Código da atividade", "Codigo_Atividade", "bigint"),
    Field("Nome da atividade", "Nome_Atividade", "string"),
    Field("Valor da atividade", "Valor_Atividade", "float"),
    Field("Nota obtida pelo aluno", "Nota_Obtida", "float"),
)

# The course spreadsheet is delivered as a file, never on the topic.
COURSE_SHEET = (
    Field("Curso", "Curso", "int"),
    Field("Nome_do_Curso", "Nome_Curso", "string"),
    Field("Periodos", "Periodos", "int"),
    Field("Carga_Horaria_Prevista_Por_Disciplina_horas", "Carga_Horaria_Prevista", "int"),
    Field("Disciplinas_Por_Periodo", "Disciplinas_Por_Periodo", "int"),
    Field("Media_de_alunos_por_disciplinas", "Media_Alunos_Disciplina", "int"),
)

# Headers of the course list as the spreadsheet program exports it, where they differ from those above.
COURSE_LIST_HEADERS = {
    "Nome do Curso": "Nome_do_Curso",
    "Carga Horaria Prevista Por Disciplina(horas)": "Carga_Horaria_Prevista_Por_Disciplina_horas",
    "Disciplinas Por Periodo": "Disciplinas_Por_Periodo",
    "Media de alunos por disciplinas": "Media_de_alunos_por_disciplinas",
}

# Kinds in the alphabetical order used when naming the kinds of a message.
KINDS: dict[str, tuple[Field, ...]] = {
    "activity": ACTIVITY,
    "enrolment": ENROLMENT,
    "student": STUDENT,
    "subject": SUBJECT,
}

# Curated table name of each kind.
TABLE_OF_KIND = {
    "student": "students",
    "subject": "subjects",
    "enrolment": "enrolments",
    "activity": "activities",
}

# Columns of a message as a Kafka source returns it.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Provenance columns appended to every landed raw row.
PROVENANCE = ("partition", "offset")


def raw_csv_schema(spec: tuple[Field, ...]) -> StructType:
    """Schema of a landed raw CSV batch: wire columns, then provenance."""
    return StructType(
        [StructField(f.wire, StringType()) for f in spec]
        + [StructField(p, StringType()) for p in PROVENANCE]
    )
