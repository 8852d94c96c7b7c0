"""Word lists and sentence templates used to generate synthetic training examples for the PII tagger."""

from collections.abc import Iterable

# Common given names and surnames from many regions. They are paired at random, so examples refer to no real person.
GIVEN_NAMES = """
    Aaron Abdul Adam Aisha Alan Alex Alexander Ali Alice Amanda Amina Amy Ana Andrea Andrew Angela Anna Anthony
    Antonio Arjun Barbara Ben Bob Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloe Chris Claire
    Daniel David Deepak Diana Diego Dmitri Edward Elena Elizabeth Emily Emma Eric Ethan Eva Fatima Felix Francesca
    Frank Gabriel George Giulia Hannah Hans Harry Helen Henry Hiroshi Hugo Ian Ibrahim Ingrid Irina Isabel Ivan Jack
    Jacob James Jan Jane Jason Javier Jean Jennifer Jessica Jin John Jorge José Joseph Juan Julia Karen Karl Kate
    Kenji Kevin Kofi Lars Laura Leila Leo Liam Linda Lisa Lucas Lucy Luis Marco Margaret Maria Marie Marta Martin Mary
    Matthew Maya Mehmet Mei Michael Michelle Miguel Mike Mohammed Nadia Nancy Natalia Nicole Nina Noah Olga Oliver
    Olivia Omar Oscar Pablo Patricia Patrick Paul Pedro Peter Pierre Rachel Rahul Raj Rebecca Richard Robert Rosa Ruth
    Ryan Sam Samuel Sandra Sanjay Sarah Sean Simon Sofia Sophie Stefan Steven Susan Thomas Tim Tom Victor Wei William
    Yuki Yusuf Zoe
""".split()
SURNAMES = """
    Adams Adeyemi Anderson Bauer Becker Bennett Bianchi Campbell Carter Castro Chen Clark Cohen Collins Costa Davis
    Diaz Dubois Edwards Evans Fernandez Fischer Foster Garcia Gomez Gonzalez Gupta Hansen Harris Hernandez Hoffmann
    Huang Hughes Ivanov Jackson Jensen Johnson Jones Kelly Khan Kim Kowalski Kumar Larsen Lee Lewis Li Liu Lopez
    Martinez McCarthy Mehta Mensah Meyer Miller Mitchell Moore Moreau Morgan Murphy Müller Nakamura Nelson Nguyen
    Novak O'Brien Parker Patel Perez Petrov Phillips Rahman Ramirez Roberts Robinson Rodriguez Rossi Sanchez Santos
    Sato Schmidt Schneider Scott Shah Sharma Silva Singh Smith Stewart Sullivan Suzuki Tanaka Taylor Thompson Torres
    Tran Turner Walker Wang Watson Weber Williams Wilson Wong Wright Yamamoto Yilmaz Zhang
""".split()

# Capitalised words that are not person names. Underscores represent spaces.
PLACES = """
    Africa America Amsterdam Argentina Asia Athens Atlanta Australia Austria Bangkok Barcelona Beijing Belgium Berlin
    Boston Brazil Brussels Buenos_Aires Cairo California Cambridge Canada Cape_Town Chicago Chile China Copenhagen
    Costa_Rica Dallas Delhi Denmark Denver Dubai Dublin Edinburgh Egypt England Europe Finland Florida France Geneva
    Germany Great_Britain Greece Hamburg Hong_Kong Houston Iceland India Indonesia Ireland Istanbul Italy Japan Kenya
    Kuala_Lumpur Lagos Las_Vegas Lisbon London Los_Angeles Madrid Manchester Melbourne Mexico Miami Middle_East Milan
    Moscow Mumbai Munich Nairobi Netherlands New_York New_Zealand Nigeria Norway Ohio Oslo Oxford Pakistan Paris Peru
    Poland Portugal Prague Puerto_Rico Rio_de_Janeiro Rome Russia San_Francisco Saudi_Arabia Scotland Seattle Seoul
    Shanghai Singapore South_Korea Spain Sri_Lanka Stockholm Sweden Switzerland Sydney São_Paulo Tel_Aviv Texas
    Thailand Tokyo Toronto Turkey Ukraine United_Kingdom United_States Vancouver Vienna Vietnam Wales Warsaw
    Washington Zurich
""".split()
PRODUCTS = """
    Adobe Amazon Android Apache Apple Bluetooth Boeing Chrome Docker Excel Facebook Firefox GitHub Google Instagram
    Intel Internet Java JavaScript Kubernetes LinkedIn Linux Microsoft Netflix Nike Oracle PayPal Python Samsung
    Siemens Sony Toyota Ubuntu Wikipedia Windows YouTube Zoom American British Chinese English European French German
    Japanese Spanish
""".split()
CALENDAR_WORDS = """
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August
    September October November December Christmas Easter
""".split()
PLACE_PREFIXES = """
    New North South East West Northern Central Lake Mount Port Fort San Santa Saint Cape Grand Upper
""".split()
PLACE_SUFFIXES = """
    Airport Avenue Bay Beach Bridge Canyon Castle Cathedral City Coast County Desert District Falls Forest Harbour
    Hill Island Islands Mountains Ocean Palace Park Republic River Road Sea Square Stadium Station Street Tower Valley
""".split()
ORGANIZATION_SUFFIXES = """
    Academy Act Agency Airlines Association Award Bank Center Centre Church Clinic Club College Commission Committee
    Company Conference Corporation Council Court Cup Day Department Empire Festival Foundation Group Hospital Hotel
    Inc Institute Journal Labs League Library License Ltd Motors Museum News Office Organization Party Press Prize
    School Services Society Software Studio Systems Team Theatre Times Union University War
""".split()

# Common words used to build headings and non-person entity names.
TOPIC_WORDS = """
    access account action advanced air annual application art artificial best black blue board book business care
    chapter chief civil climate cloud code common community computer conditions contact content control creative
    credit customer daily data deep delivery design development digital director early edition education energy
    engineering error event executive family federal final finance first food free general getting global golden good
    government green guide happy health high history home house human important information insurance intelligence
    international key language law learning legal life list local machine main management manager market marketing
    media medical meeting model modern music national natural nations network next notes notice number officer online
    open operations order page payment people personal plan policy power privacy product program project public
    quality question quick read real red release report research reserved resources review rights royal safety sales
    science search security senior service settings smart social source special start state status steps strategy
    summary summer support system technical technology terms test time total training travel united update user water
    web white world year
""".split()
STOP_WORDS = """
    a about after again all also although an and another any are as ask at because been before both but by call can
    could did during each earlier even every finally for from had has have he her here his how however i if in is it
    its just last later let many maybe meanwhile meet more most my next no not now of on once one only or our over
    perhaps please recently see send she should since so some still tell thank thanks that the their then there these
    they this those to today tomorrow two under unfortunately until visit was we were what when where which while who
    why will with would yesterday you your
""".split()
ROLES = """
    accountant applicant assistant author brother chef client coach colleague cousin customer daughter defendant
    director doctor driver editor employee engineer father friend husband landlord lawyer manager mother neighbour
    nurse owner patient reporter sister son spokesperson student teacher tenant uncle wife witness
""".split()
TITLES = """
    Mr. Mrs. Ms. Dr. Prof. Mr Mrs Ms Dr Miss Sir Professor Doctor Judge Officer Detective Senator President Mayor
    Captain Coach Nurse Aunt Uncle Herr Frau Monsieur Madame Señor Señora
""".split()
ADDRESSEES = """
    Admin All Applicant Billing Client Colleagues Customer Customer_Service Editor Everyone Friends Guest
    Hiring_Manager Human_Resources Madam Member Parents Reader Reception Resident Sales Security Sir Staff Students
    Subscriber Support Team User Valued_Customer World
""".split()
# Verbs that take a person as their subject or object, respectively.
PERSON_SUBJECT_VERBS = """
    admitted agreed answered apologised argued asked believes called complained died explained graduated insisted
    laughed lives married nodded recalled replied resigned retired said says signed smiled spoke suggested testified
    thinks told wants works wrote
""".split()
PERSON_OBJECT_VERBS = """
    arrested ask asked called email hired interviewed invited married met remind tell thank thanked told
""".split()

# Template slots: `person` is a full name, `anyone` is a full or partial name, and `a` and `b` are any noun phrases.
SENTENCE_TEMPLATES = """
    {title} {anyone} {words}.
    {Words} {title} {anyone} {words}.
    {Words} {title} {anyone}.
    {Words} {title} {anyone} {words} {title} {anyone} {words}.
    {title} {anyone}, {words} {title} {anyone} {words}.
    {person} {act} {words}.
    {Words}, {anyone} {act} {words}.
    "{Words}," {act} {anyone}.
    {Words} {treatment} {anyone} {words}.
    {Words} {role}, {anyone}, {words}.
    {Words} my {role} {anyone} {words}.
    {Role} {person} {words}.
    {Role}: {anyone}
    {person}, a {role} at {body}, {act} {words}.
    {person}, {age}, of {place}, {words}.
    {person} was born in {place} {words}.
    {person}'s {topic} {words}.
    {Words} {person}'s {role} {words}.
    {Words} {person} and {person} {words}.
    {Words} {person}, {person} and {person}.
    {Words} according to {person} of {body}.
    {greeting} {anyone},
    {greeting} {anyone}, {words}.
    {greeting} {addressee},
    {greeting} {addressee}, {words}.
    {Words} please contact {addressee} {words}.
    {Words} please contact {person} {words}.
    Contact {addressee} {words}.
    {closing}, {anyone}
    {field}: {person}
    {field}: {addressee}
    {introduction} {anyone} {words}.
    {Words} {credit} {person} on {day}.
    Subject: {heading}
    {heading}
    {heading}: {words}.
    {Words} the {heading} {words}.
    The {heading} {words}.
    {Words} the {body} {words}.
    The {body} {words}.
    {Words} {toward} {place} {words}.
    {Words} {toward} {place}, {place}.
    {Words} on {day} {a} {words}.
    {Words} {day} {age} {words}.
    {a} {words}.
    {a} {words} {b}.
    {Words} {a} {words}.
    {Words} {a} {words} {b} {words}.
    {Words} {a}.
    {Words} {a}, {words} {b}?
    {Words} ({a}) {words}.
    {Word} {a} {words}.
    {Word} {a} {words} {b}.
""".strip().split("\n    ")
SLOT_WORDS = {
    "title": TITLES,
    "act": PERSON_SUBJECT_VERBS,
    "treatment": PERSON_OBJECT_VERBS,
    "role": ROLES,
    "topic": TOPIC_WORDS,
    "day": CALENDAR_WORDS,
    "addressee": ADDRESSEES,
    "greeting": (
        "Dear",
        "Dear",
        "Hi",
        "Hello",
        "Hey",
        "Good morning",
        "Liebe",
        "Lieber",
        "Cher",
        "Hola",
    ),
    "closing": (
        "Regards",
        "Best regards",
        "Kind regards",
        "Sincerely",
        "Thanks",
        "Thank you",
        "Cheers",
        "Best wishes",
    ),
    "field": ("From", "To", "Cc", "Name", "Attn", "Signed", "Contact", "Recipient"),
    "introduction": (
        "My name is",
        "my name is",
        "I am",
        "I'm",
        "a man named",
        "ich heiße",
        "je m'appelle",
        "me llamo",
    ),
    "credit": (
        "signed by",
        "written by",
        "approved by",
        "led by",
        "photo by",
        "assigned to",
        "belongs to",
        "with",
    ),
    "toward": ("in", "in", "to", "from", "near", "at", "across", "visited"),
}


def build_gazetteers(common_words: Iterable[str]) -> list[list[str]]:
    """Build the tagger's gazetteers, adding the corpus's ``common_words`` (except given names) to the topic words."""
    given_names = {name.lower() for name in GIVEN_NAMES}
    topics = [
        *TOPIC_WORDS,
        *ADDRESSEES,
        *(word for word in common_words if word not in given_names),
    ]
    context_cues = (
        STOP_WORDS,
        TITLES,
        ROLES,
        PERSON_SUBJECT_VERBS,
        PERSON_OBJECT_VERBS,
        PLACE_PREFIXES,
        PLACE_SUFFIXES + ORGANIZATION_SUFFIXES,
    )
    gazetteers = (
        *context_cues,
        topics,
        PLACES + PRODUCTS + CALENDAR_WORDS,
        GIVEN_NAMES,
        SURNAMES,
    )
    return [[word.replace("_", " ") for word in words] for words in gazetteers]
